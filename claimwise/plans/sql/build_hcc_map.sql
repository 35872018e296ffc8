WITH RECURSIVE hx AS (
  SELECT icd10, age_cond, sex_cond, age_split, sex_split, unnest([cc_1, cc_2, cc_3]) AS cc
  FROM hcc_map WHERE valid_2022 = 'Y'
),
hy AS (
  SELECT *, replace(regexp_replace(CAST(cc AS VARCHAR), '\.0$', ''), '.', '_') AS t FROM hx WHERE cc IS NOT NULL
),
hmap AS (
  SELECT DISTINCT icd10, 'HHS_HCC' || lpad(split_part(t, '_', 1), 3, '0') || CASE WHEN strpos(t, '_') > 0 THEN '_' || substr(t, strpos(t, '_') + 1) ELSE '' END AS hcc,
         age_cond, upper(substr(sex_cond, 1, 1)) AS sex_cond, age_split, upper(substr(sex_split, 1, 1)) AS sex_split
  FROM hy
)
SELECT icd10, hcc, age_cond, sex_cond, age_split, sex_split FROM hmap
