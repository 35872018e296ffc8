SELECT deid_mbr_id, cov_start_dt, months,
       CASE WHEN months > 0 THEN 'ED_' || CAST(least(months, 12) AS VARCHAR) END AS ed_variable
FROM (
  SELECT DISTINCT deid_mbr_id, cov_start_dt,
    CAST(12 * (year(DATE '2022-05-31') - year(cov_start_dt)) + (month(DATE '2022-05-31') - month(cov_start_dt))
         - CASE WHEN day(cov_start_dt) > 31 THEN 1 ELSE 0 END AS INTEGER) AS months
  FROM eligibility WHERE deid_mbr_id IS NOT NULL
)
