WITH costs AS (
  SELECT deid_pat_id AS pat_id, sum(allowed_charge_amt_src) AS cost FROM {{claims_period_extract}}
  WHERE clm_coverage_type = 'MED' AND clm_status = 'P' GROUP BY deid_pat_id
),
visits AS (
  SELECT v.deid_pat_id AS pat_id, v.rend_npi, count(DISTINCT v.deid_clm_id) AS claims
  FROM {{scan_paid_medical_claims}} v JOIN {{specialty_picklist}} p USING (rend_cms_spec_cd_desc)
  WHERE p.picked AND v.srv_start_dt BETWEEN DATE '2021-06-01' AND DATE '2022-05-31' GROUP BY ALL
),
main_provider AS (
  SELECT pat_id, rend_npi FROM visits
  QUALIFY row_number() OVER (PARTITION BY pat_id ORDER BY claims DESC, rend_npi) = 1
),
members AS (
  SELECT rend_npi, round(silver, 4) AS score, coalesce(cost, 0) AS cost
  FROM {{one_row_per_member}} JOIN main_provider USING (pat_id) LEFT JOIN costs USING (pat_id) WHERE silver IS NOT NULL
),
sums AS (SELECT rend_npi, count(*) AS members, sum(score) AS score, sum(cost) AS cost FROM members GROUP BY rend_npi)
SELECT *, cost / nullif(score, 0) AS cost_per_risk,
  cost / nullif(score, 0) / nullif(sum(cost) OVER () / nullif(sum(score) OVER (), 0), 0) AS relative
FROM sums
