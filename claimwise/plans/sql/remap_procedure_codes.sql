WITH codes AS (
  SELECT proc_cd, count(*) AS n_lines, substr(min(proc_cd_desc), 1, 30) AS description
  FROM {{scan_paid_medical_claims}} WHERE proc_cd IS NOT NULL AND NOT starts_with(proc_cd, '$') GROUP BY proc_cd
),
found AS (
  SELECT c.proc_cd, arg_max(r.section, r.seq) AS section
  FROM codes c JOIN {{corrected_ranges}} r ON c.proc_cd BETWEEN r.range_start AND r.range_end GROUP BY c.proc_cd
)
SELECT proc_cd, description, coalesce(b.section, 'To be classified later') AS section_before,
       coalesce(f.section, 'To be classified later') AS section,
       coalesce(b.section, 'To be classified later') <> coalesce(f.section, 'To be classified later') AS changed,
       f.section IS NULL AND length(proc_cd) = 5 AS to_fix, n_lines
FROM codes LEFT JOIN {{last_match_section}} b USING (proc_cd) LEFT JOIN found f USING (proc_cd)
