WITH RECURSIVE scan AS (
  SELECT DISTINCT deid_clm_id, clm_line_no, deid_pat_id, rend_npi, rend_taxonomy_cd_desc, rend_cms_spec_cd_desc, place_of_srv_cd, place_of_srv_cd_desc, proc_cd_type, proc_cd, proc_cd_desc, allowed_charge_amt_src, total_charge_amt, srv_start_dt, srv_end_dt
  FROM claim_lines WHERE clm_coverage_type = 'MED' AND clm_status = 'P' AND clm_type = 'HC' AND rend_npi IS NOT NULL
)
SELECT deid_clm_id, clm_line_no, rend_npi, rend_cms_spec_cd_desc, place_of_srv_cd, proc_cd, allowed_charge_amt_src
FROM scan WHERE rend_cms_spec_cd_desc IN ('Family practice', 'Internal medicine', 'Pediatric medicine', 'Nurse practitioner')
