WITH RECURSIVE demo AS (
  SELECT DISTINCT deid_mbr_id AS pat_id, mbr_gender AS pat_gender, mbr_birth_dt AS pat_birth_dt FROM eligibility
),
span AS (
  SELECT deid_mbr_id, min(cov_start_dt) AS first_start FROM eligibility
  WHERE deid_mbr_id IS NOT NULL GROUP BY deid_mbr_id
),
cohort0 AS (
  SELECT d.pat_id, s.first_start AS cov_start_dt, d.pat_gender, d.pat_birth_dt
  FROM demo d JOIN span s ON d.pat_id = s.deid_mbr_id
  WHERE s.first_start <= DATE '2021-06-01'
  UNION ALL
  SELECT pat_id, pat_birth_dt AS cov_start_dt, pat_gender, pat_birth_dt FROM demo
  WHERE pat_birth_dt >= DATE '2021-06-01'
),
cohort AS (
  SELECT pat_id, cov_start_dt, pat_gender, pat_birth_dt,
         CAST(year(DATE '2022-05-31') - year(pat_birth_dt) AS INTEGER) AS pat_age,
         CAST(12 * (year(DATE '2022-05-31') - year(cov_start_dt)) + (month(DATE '2022-05-31') - month(cov_start_dt)) AS INTEGER) AS enrol_duration
  FROM cohort0
  WHERE 12 * (year(DATE '2022-05-31') - year(cov_start_dt)) + (month(DATE '2022-05-31') - month(cov_start_dt)) > 0
),
bands AS (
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
asv0 AS (
  SELECT c.pat_id, b.model, c.pat_gender, c.pat_age, b.variable AS band_var,
         'ED_' || CAST(least(c.enrol_duration, 12) AS VARCHAR) AS ed_var
  FROM cohort c JOIN bands b
    ON b.sex = upper(substr(trim(c.pat_gender), 1, 1))
   AND c.pat_age >= b.age_lo AND (b.age_hi IS NULL OR c.pat_age <= b.age_hi)
),
asv AS (
  SELECT pat_id, model, pat_gender, pat_age, band_var AS variable, 1 AS value FROM asv0
  UNION
  SELECT pat_id, model, pat_gender, pat_age, ed_var AS variable, 1 AS value FROM asv0
)
SELECT pat_id, model, pat_gender, pat_age, variable, value FROM asv
