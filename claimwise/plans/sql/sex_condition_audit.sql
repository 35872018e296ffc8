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
dlong AS (
  SELECT DISTINCT pat_id, icd10 FROM (
    SELECT deid_pat_id AS pat_id, unnest([diag_cd_1, diag_cd_2, diag_cd_3, diag_cd_4, diag_cd_5]) AS icd10
    FROM claim_lines
  ) WHERE icd10 IS NOT NULL
),
mdiag AS (
  SELECT DISTINCT d.pat_id, d.icd10, c.pat_gender, c.pat_age FROM dlong d JOIN cohort c ON d.pat_id = c.pat_id
),
hx AS (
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
SELECT CASE WHEN h.sex_cond IS NULL OR h.sex_cond = upper(substr(trim(m.pat_gender), 1, 1)) THEN 'pass' ELSE 'fail' END AS outcome,
       count(*) AS n
FROM mdiag m JOIN hmap h ON m.icd10 = h.icd10 GROUP BY 1
