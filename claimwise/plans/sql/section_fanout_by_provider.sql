WITH lines AS (
  SELECT rend_npi, deid_clm_id, proc_cd, m FROM {{scan_paid_medical_claims}}
  JOIN (SELECT proc_cd, count(*) AS m FROM {{code_match_table}} GROUP BY proc_cd) USING (proc_cd)
),
codes AS (SELECT rend_npi, proc_cd, sum(m - 1) AS added FROM lines WHERE m > 1 GROUP BY ALL),
worst AS (
  SELECT rend_npi, proc_cd AS top_code FROM codes
  QUALIFY row_number() OVER (PARTITION BY rend_npi ORDER BY added DESC, proc_cd) = 1
)
SELECT rend_npi, count(*) AS n_before, CAST(sum(m) AS BIGINT) AS n_after,
  count(DISTINCT CASE WHEN m > 1 THEN deid_clm_id END) AS claims, any_value(top_code) AS top_code
FROM lines JOIN worst USING (rend_npi) GROUP BY rend_npi
