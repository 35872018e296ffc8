SELECT deid_clm_id, clm_line_no, deid_pat_id, pat_birth_dt, clm_type, clm_status, clm_coverage_type, rend_npi, proc_cd_type, proc_cd, allowed_charge_amt_src, srv_start_dt, diag_cd_1, diag_cd_2, diag_cd_3, diag_cd_4, diag_cd_5, loaded_at FROM (
  SELECT *, row_number() OVER (PARTITION BY deid_clm_id, clm_line_no ORDER BY loaded_at DESC) AS rn FROM claim_lines
) WHERE rn = 1 AND srv_start_dt BETWEEN DATE '2021-06-01' AND DATE '2022-05-31'
