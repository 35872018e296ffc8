WITH RECURSIVE bands AS (
  SELECT model, variable,
    CASE WHEN regexp_matches(variable, '^[MF]AGE_LAST_[0-9]+_([0-9]+|GT)$') THEN substr(variable, 1, 1)
         ELSE substr(regexp_extract(variable, '_(MALE|FEMALE)$', 1), 1, 1) END AS sex,
    CASE WHEN regexp_matches(variable, '^[MF]AGE_LAST_[0-9]+_([0-9]+|GT)$') THEN CAST(regexp_extract(variable, '^[MF]AGE_LAST_([0-9]+)_', 1) AS INTEGER)
         ELSE CAST(regexp_extract(variable, '^AGE([0-9]+)_', 1) AS INTEGER) END AS age_lo,
    CASE WHEN regexp_matches(variable, '^[MF]AGE_LAST_[0-9]+_[0-9]+$') THEN CAST(regexp_extract(variable, '_([0-9]+)$', 1) AS INTEGER)
         WHEN regexp_matches(variable, '^AGE[0-9]+_(MALE|FEMALE)$') THEN CAST(regexp_extract(variable, '^AGE([0-9]+)_', 1) AS INTEGER) END AS age_hi
  FROM age_sex_bands
  WHERE model <> 'Adult, Child, Infant'
    AND (regexp_matches(variable, '^[MF]AGE_LAST_[0-9]+_([0-9]+|GT)$') OR regexp_matches(variable, '^AGE[0-9]+_(MALE|FEMALE)$'))
),
fw AS (
  SELECT model, variable, is_used,
    round(TRY_CAST(trim(platinum_level) AS DOUBLE), 4) AS platinum,
    round(TRY_CAST(trim(gold_level) AS DOUBLE), 4) AS gold,
    round(TRY_CAST(trim(silver_level) AS DOUBLE), 4) AS silver,
    round(TRY_CAST(trim(bronze_level) AS DOUBLE), 4) AS bronze,
    round(TRY_CAST(trim(catastrophic_level) AS DOUBLE), 4) AS catastrophic
  FROM model_factors WHERE model IS NOT NULL
)
, people AS (
  SELECT DISTINCT deid_mbr_id AS pat_id, mbr_gender AS pat_gender, mbr_birth_dt AS pat_birth_dt
  FROM eligibility WHERE deid_mbr_id IS NOT NULL AND mbr_birth_dt IS NOT NULL
),
aged AS (SELECT *, (DATE '2022-05-31' - pat_birth_dt) / 365.2453 AS age FROM people),
labels AS (
  SELECT DISTINCT age_lo, regexp_extract(variable, '_([0-9]+|GT)$', 1) AS upper FROM bands
  WHERE regexp_matches(variable, '^[MF]AGE_LAST_')
),
brk AS (SELECT DISTINCT age_lo FROM labels),
found AS (
  SELECT a.*, (SELECT max(age_lo) FROM brk WHERE brk.age_lo <= a.age) AS age_low FROM aged a
),
named AS (
  SELECT f.*, upper(substr(trim(f.pat_gender), 1, 1)) || 'AGE_LAST_' || CAST(f.age_low AS VARCHAR) || '_' || l.upper AS variable
  FROM found f JOIN labels l ON l.age_lo = f.age_low
)
SELECT n.pat_id, n.pat_gender, n.pat_birth_dt, n.age, n.variable, w.model, w.silver AS risk
FROM named n JOIN fw w ON w.variable = n.variable AND w.is_used = 'Y'
