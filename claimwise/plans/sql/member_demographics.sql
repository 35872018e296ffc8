SELECT DISTINCT deid_mbr_id AS pat_id, mbr_gender AS pat_gender, mbr_birth_dt AS pat_birth_dt,
       CAST(year(DATE '2022-05-31') - year(mbr_birth_dt) AS INTEGER) AS age_rpt
FROM eligibility
