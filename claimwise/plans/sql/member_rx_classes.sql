SELECT DISTINCT m.pat_id, d.rxc, d.rxc_label
FROM (SELECT DISTINCT deid_pat_id AS pat_id, proc_cd AS hcpcs FROM claim_lines
      WHERE proc_cd_type = 'HCPCS' AND proc_cd IS NOT NULL) m
JOIN drug_codes d ON d.hcpcs = m.hcpcs
