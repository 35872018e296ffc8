SELECT deid_clm_id, clm_line_no, version, loaded_at, version = count(*) OVER (PARTITION BY deid_clm_id, clm_line_no) AS is_latest
FROM (SELECT deid_clm_id, clm_line_no, loaded_at,
             CAST(row_number() OVER (PARTITION BY deid_clm_id, clm_line_no ORDER BY loaded_at) AS INTEGER) AS version
      FROM claim_lines)
