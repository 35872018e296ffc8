SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY deid_clm_id, clm_line_no ORDER BY loaded_at DESC) AS rn FROM claim_lines
) WHERE rn = 1
