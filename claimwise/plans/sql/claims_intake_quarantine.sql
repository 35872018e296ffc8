WITH ids AS (SELECT DISTINCT deid_mbr_id FROM eligibility WHERE deid_mbr_id IS NOT NULL),
chk AS (
  SELECT c.deid_clm_id, c.clm_line_no, c.loaded_at,
    list_filter([
      CASE WHEN c.allowed_charge_amt_src IS NULL OR c.allowed_charge_amt_src < 0 THEN 'bad_amount' END,
      CASE WHEN c.srv_end_dt < c.srv_start_dt THEN 'end_before_start' END,
      CASE WHEN c.proc_cd IS NULL OR trim(c.proc_cd) = '' THEN 'missing_procedure' END,
      CASE WHEN c.rend_npi IS NULL THEN 'missing_provider' END,
      CASE WHEN i.deid_mbr_id IS NULL THEN 'unknown_member' END
    ], lambda x: x IS NOT NULL) AS reasons
  FROM claim_lines c LEFT JOIN ids i ON i.deid_mbr_id = c.deid_pat_id
)
SELECT deid_clm_id, clm_line_no, loaded_at, reasons FROM chk WHERE len(reasons) > 0
