WITH RECURSIVE aconds AS (
  SELECT DISTINCT condition FROM (SELECT unnest([age_cond, age_split]) AS condition FROM hcc_map)
  WHERE condition IS NOT NULL
),
aform AS (
  SELECT condition,
    CASE WHEN regexp_matches(condition, '^\s*\d+\s*<=\s*age\s*<=\s*\d+\s*$') THEN 'between'
         WHEN regexp_matches(condition, '^\s*age\s*<\s*\d+\s*$') THEN 'below'
         WHEN regexp_matches(condition, '^\s*age\s*>=\s*\d+\s*$') THEN 'atleast'
         WHEN regexp_matches(condition, '^\s*age\s*=\s*\d+\s*$') THEN 'equal' END AS form,
    TRY_CAST(regexp_extract(condition, '(\d+)', 1) AS INTEGER) AS n1,
    TRY_CAST(regexp_extract(condition, '\d+\D+(\d+)', 1) AS INTEGER) AS n2
  FROM aconds
),
apar AS (
  SELECT condition,
    CASE WHEN form IN ('between', 'atleast', 'equal') THEN n1 END AS age_lo,
    CASE WHEN form IN ('between', 'atleast', 'equal') THEN true END AS lo_inclusive,
    CASE WHEN form = 'between' THEN n2 WHEN form IN ('below', 'equal') THEN n1 END AS age_hi,
    CASE WHEN form IN ('between', 'equal') THEN true WHEN form = 'below' THEN false END AS hi_inclusive
  FROM aform
)
SELECT condition, age_lo, lo_inclusive, age_hi, hi_inclusive FROM apar
