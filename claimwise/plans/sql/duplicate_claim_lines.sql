SELECT deid_clm_id, clm_line_no, count(*) AS n, count(DISTINCT loaded_at) AS versions
FROM claim_lines GROUP BY deid_clm_id, clm_line_no HAVING count(*) > 1
