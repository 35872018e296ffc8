WITH RECURSIVE scan AS (
  SELECT DISTINCT deid_clm_id, clm_line_no, deid_pat_id, rend_npi, rend_taxonomy_cd_desc, rend_cms_spec_cd_desc, place_of_srv_cd, place_of_srv_cd_desc, proc_cd_type, proc_cd, proc_cd_desc, allowed_charge_amt_src, total_charge_amt, srv_start_dt, srv_end_dt
  FROM claim_lines WHERE clm_coverage_type = 'MED' AND clm_status = 'P' AND clm_type = 'HC' AND rend_npi IS NOT NULL
),
codes AS (
  SELECT proc_cd, count(*) AS n,
    CASE WHEN length(proc_cd) = 5 AND substr(proc_cd, 5, 1) BETWEEN 'A' AND 'Z' THEN substr(proc_cd, 5, 1)
         ELSE substr(proc_cd, 1, 1) END AS code_class
  FROM scan WHERE proc_cd IS NOT NULL AND NOT starts_with(proc_cd, '$') GROUP BY proc_cd
),
crj AS (
  SELECT c.proc_cd, r.seq, r.section FROM codes c JOIN proc_ranges r
    ON c.proc_cd >= r.range_start AND c.proc_cd <= r.range_end AND c.code_class = CASE WHEN length(r.range_start) = 5 AND substr(r.range_start, 5, 1) BETWEEN 'A' AND 'Z' THEN substr(r.range_start, 5, 1) ELSE substr(r.range_start, 1, 1) END
)
SELECT proc_cd, seq, section FROM crj
