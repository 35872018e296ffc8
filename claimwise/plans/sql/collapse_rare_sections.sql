WITH RECURSIVE lines AS (
  SELECT DISTINCT deid_clm_id, clm_line_no, deid_pat_id, rend_npi, rend_taxonomy_cd_desc, place_of_srv_cd, proc_cd, allowed_charge_amt_src, srv_start_dt FROM claim_lines WHERE clm_coverage_type = 'MED' AND clm_status = 'P' AND clm_type = 'HC' AND rend_npi IS NOT NULL
),
lm AS (
  SELECT l.proc_cd, max(r.seq) AS seq FROM (SELECT DISTINCT proc_cd FROM lines) l
  JOIN proc_ranges r ON l.proc_cd >= r.range_start AND l.proc_cd <= r.range_end
  GROUP BY l.proc_cd
),
tagged AS (
  SELECT l.*, r.section, CASE WHEN lm.seq IS NOT NULL THEN 'sec_' || CAST(lm.seq AS VARCHAR) END AS sec_no
  FROM lines l LEFT JOIN lm ON l.proc_cd = lm.proc_cd LEFT JOIN proc_ranges r ON r.seq = lm.seq
),
pcounts AS (
  SELECT rend_npi, rend_taxonomy_cd_desc, sec_no, any_value(section) AS section, count(*) AS n
  FROM tagged WHERE sec_no IS NOT NULL GROUP BY rend_npi, rend_taxonomy_cd_desc, sec_no
),
well AS (
  SELECT sec_no, CAST(substr(sec_no, 5) AS INTEGER) AS sec_index, count(*) AS n
  FROM tagged WHERE sec_no IS NOT NULL GROUP BY sec_no HAVING count(*) > 99
)
SELECT rend_npi, rend_taxonomy_cd_desc,
       CASE WHEN sec_no IN (SELECT sec_no FROM well) THEN sec_no ELSE 'sec_oth' END AS sec_group, sum(n) AS n
FROM pcounts GROUP BY ALL
