WITH RECURSIVE scan AS (
  SELECT DISTINCT deid_clm_id, clm_line_no, deid_pat_id, rend_npi, rend_taxonomy_cd_desc, rend_cms_spec_cd_desc, place_of_srv_cd, place_of_srv_cd_desc, proc_cd_type, proc_cd, proc_cd_desc, allowed_charge_amt_src, total_charge_amt, srv_start_dt, srv_end_dt
  FROM claim_lines WHERE clm_coverage_type = 'MED' AND clm_status = 'P' AND clm_type = 'HC' AND rend_npi IS NOT NULL
)
, c AS (
  SELECT place_of_srv_cd, place_of_srv_cd_desc, count(*) AS n FROM scan
  WHERE place_of_srv_cd IS NOT NULL GROUP BY place_of_srv_cd, place_of_srv_cd_desc
)
SELECT place_of_srv_cd, place_of_srv_cd_desc, n,
       CASE WHEN place_of_srv_cd IN ('11', '22', '23') THEN 1 ELSE 0 END AS use
FROM c a WHERE 1 + (SELECT count(*) FROM c b WHERE b.n > a.n) <= 20
