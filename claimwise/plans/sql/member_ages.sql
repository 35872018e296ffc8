SELECT deid_mbr_id, mbr_birth_dt,
       CAST(year(DATE '2022-05-31') - year(mbr_birth_dt) AS INTEGER) AS age_year_boundary,
       (DATE '2022-05-31' - mbr_birth_dt) / 365.2453 AS age_elapsed,
       CAST(floor((DATE '2022-05-31' - mbr_birth_dt) / 365.2453) AS INTEGER) AS age_whole
FROM (SELECT DISTINCT deid_mbr_id, mbr_birth_dt FROM eligibility WHERE deid_mbr_id IS NOT NULL)
