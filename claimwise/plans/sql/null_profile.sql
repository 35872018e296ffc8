SELECT 'claim_lines' AS table_name, 'deid_clm_id' AS column_name, count(*) - count(deid_clm_id) AS null_count, count(*) AS row_count FROM claim_lines
UNION ALL
SELECT 'claim_lines' AS table_name, 'clm_line_no' AS column_name, count(*) - count(clm_line_no) AS null_count, count(*) AS row_count FROM claim_lines
UNION ALL
SELECT 'claim_lines' AS table_name, 'deid_pat_id' AS column_name, count(*) - count(deid_pat_id) AS null_count, count(*) AS row_count FROM claim_lines
UNION ALL
SELECT 'claim_lines' AS table_name, 'pat_birth_dt' AS column_name, count(*) - count(pat_birth_dt) AS null_count, count(*) AS row_count FROM claim_lines
UNION ALL
SELECT 'claim_lines' AS table_name, 'clm_type' AS column_name, count(*) - count(clm_type) AS null_count, count(*) AS row_count FROM claim_lines
UNION ALL
SELECT 'claim_lines' AS table_name, 'clm_status' AS column_name, count(*) - count(clm_status) AS null_count, count(*) AS row_count FROM claim_lines
UNION ALL
SELECT 'claim_lines' AS table_name, 'clm_coverage_type' AS column_name, count(*) - count(clm_coverage_type) AS null_count, count(*) AS row_count FROM claim_lines
UNION ALL
SELECT 'claim_lines' AS table_name, 'rend_npi' AS column_name, count(*) - count(rend_npi) AS null_count, count(*) AS row_count FROM claim_lines
UNION ALL
SELECT 'claim_lines' AS table_name, 'rend_taxonomy_cd_desc' AS column_name, count(*) - count(rend_taxonomy_cd_desc) AS null_count, count(*) AS row_count FROM claim_lines
UNION ALL
SELECT 'claim_lines' AS table_name, 'rend_cms_spec_cd' AS column_name, count(*) - count(rend_cms_spec_cd) AS null_count, count(*) AS row_count FROM claim_lines
UNION ALL
SELECT 'claim_lines' AS table_name, 'rend_cms_spec_cd_desc' AS column_name, count(*) - count(rend_cms_spec_cd_desc) AS null_count, count(*) AS row_count FROM claim_lines
UNION ALL
SELECT 'claim_lines' AS table_name, 'place_of_srv_cd' AS column_name, count(*) - count(place_of_srv_cd) AS null_count, count(*) AS row_count FROM claim_lines
UNION ALL
SELECT 'claim_lines' AS table_name, 'place_of_srv_cd_desc' AS column_name, count(*) - count(place_of_srv_cd_desc) AS null_count, count(*) AS row_count FROM claim_lines
UNION ALL
SELECT 'claim_lines' AS table_name, 'proc_cd_type' AS column_name, count(*) - count(proc_cd_type) AS null_count, count(*) AS row_count FROM claim_lines
UNION ALL
SELECT 'claim_lines' AS table_name, 'proc_cd' AS column_name, count(*) - count(proc_cd) AS null_count, count(*) AS row_count FROM claim_lines
UNION ALL
SELECT 'claim_lines' AS table_name, 'proc_cd_desc' AS column_name, count(*) - count(proc_cd_desc) AS null_count, count(*) AS row_count FROM claim_lines
UNION ALL
SELECT 'claim_lines' AS table_name, 'allowed_charge_amt_src' AS column_name, count(*) - count(allowed_charge_amt_src) AS null_count, count(*) AS row_count FROM claim_lines
UNION ALL
SELECT 'claim_lines' AS table_name, 'total_charge_amt' AS column_name, count(*) - count(total_charge_amt) AS null_count, count(*) AS row_count FROM claim_lines
UNION ALL
SELECT 'claim_lines' AS table_name, 'srv_start_dt' AS column_name, count(*) - count(srv_start_dt) AS null_count, count(*) AS row_count FROM claim_lines
UNION ALL
SELECT 'claim_lines' AS table_name, 'srv_end_dt' AS column_name, count(*) - count(srv_end_dt) AS null_count, count(*) AS row_count FROM claim_lines
UNION ALL
SELECT 'claim_lines' AS table_name, 'diag_cd_1' AS column_name, count(*) - count(diag_cd_1) AS null_count, count(*) AS row_count FROM claim_lines
UNION ALL
SELECT 'claim_lines' AS table_name, 'diag_cd_2' AS column_name, count(*) - count(diag_cd_2) AS null_count, count(*) AS row_count FROM claim_lines
UNION ALL
SELECT 'claim_lines' AS table_name, 'diag_cd_3' AS column_name, count(*) - count(diag_cd_3) AS null_count, count(*) AS row_count FROM claim_lines
UNION ALL
SELECT 'claim_lines' AS table_name, 'diag_cd_4' AS column_name, count(*) - count(diag_cd_4) AS null_count, count(*) AS row_count FROM claim_lines
UNION ALL
SELECT 'claim_lines' AS table_name, 'diag_cd_5' AS column_name, count(*) - count(diag_cd_5) AS null_count, count(*) AS row_count FROM claim_lines
UNION ALL
SELECT 'claim_lines' AS table_name, 'loaded_at' AS column_name, count(*) - count(loaded_at) AS null_count, count(*) AS row_count FROM claim_lines
UNION ALL
SELECT 'eligibility', 'deid_mbr_id', count(*) - count(deid_mbr_id), count(*) FROM eligibility
UNION ALL
SELECT 'eligibility', 'mbr_gender', count(*) - count(mbr_gender), count(*) FROM eligibility
UNION ALL
SELECT 'eligibility', 'mbr_birth_dt', count(*) - count(mbr_birth_dt), count(*) FROM eligibility
UNION ALL
SELECT 'eligibility', 'cov_start_dt', count(*) - count(cov_start_dt), count(*) FROM eligibility
UNION ALL
SELECT 'eligibility', 'cov_end_dt', count(*) - count(cov_end_dt), count(*) FROM eligibility
