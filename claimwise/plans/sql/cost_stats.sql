WITH RECURSIVE scan AS (
  SELECT DISTINCT deid_clm_id, clm_line_no, deid_pat_id, rend_npi, rend_taxonomy_cd_desc, rend_cms_spec_cd_desc, place_of_srv_cd, place_of_srv_cd_desc, proc_cd_type, proc_cd, proc_cd_desc, allowed_charge_amt_src, total_charge_amt, srv_start_dt, srv_end_dt
  FROM claim_lines WHERE clm_coverage_type = 'MED' AND clm_status = 'P' AND clm_type = 'HC' AND rend_npi IS NOT NULL
)
SELECT proc_cd, count(*) AS n, -- mean in exact micro-units, rounded half away from zero to cents
       sign(sum(CAST(CAST(allowed_charge_amt_src AS DECIMAL(30,6)) * 1000000 AS HUGEINT)))
         * ((2 * abs(sum(CAST(CAST(allowed_charge_amt_src AS DECIMAL(30,6)) * 1000000 AS HUGEINT))) + count(allowed_charge_amt_src) * 10000)
            // (2 * count(allowed_charge_amt_src) * 10000)) / 100.0 AS mean_allowed,
       round(min(allowed_charge_amt_src), 2) AS min_allowed, round(max(allowed_charge_amt_src), 2) AS max_allowed
FROM scan WHERE proc_cd IS NOT NULL AND NOT starts_with(proc_cd, '$') GROUP BY proc_cd
