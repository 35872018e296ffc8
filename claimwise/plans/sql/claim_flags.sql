WITH RECURSIVE scan AS (
  SELECT DISTINCT deid_clm_id, clm_line_no, deid_pat_id, rend_npi, rend_taxonomy_cd_desc, rend_cms_spec_cd_desc, place_of_srv_cd, place_of_srv_cd_desc, proc_cd_type, proc_cd, proc_cd_desc, allowed_charge_amt_src, total_charge_amt, srv_start_dt, srv_end_dt
  FROM claim_lines WHERE clm_coverage_type = 'MED' AND clm_status = 'P' AND clm_type = 'HC' AND rend_npi IS NOT NULL
)
SELECT deid_clm_id, clm_line_no, proc_cd,
       CASE WHEN rend_taxonomy_cd_desc IS NULL THEN 0 ELSE 1 END AS has_tax_cd,
       CASE WHEN contains(lower(proc_cd_desc), 'fee') THEN 1 ELSE 0 END AS is_fee
FROM scan
