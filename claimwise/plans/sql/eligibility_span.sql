SELECT deid_mbr_id, min(cov_start_dt) AS first_start, max(cov_end_dt) AS last_end
FROM eligibility WHERE deid_mbr_id IS NOT NULL GROUP BY deid_mbr_id
