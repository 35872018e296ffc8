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
)
SELECT * FROM cohort
