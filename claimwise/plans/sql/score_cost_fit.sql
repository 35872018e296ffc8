WITH costs AS (
  SELECT deid_pat_id AS pat_id, sum(allowed_charge_amt_src) AS cost FROM {{claims_period_extract}}
  WHERE clm_coverage_type = 'MED' AND clm_status = 'P' GROUP BY deid_pat_id
),
members AS (
  SELECT pat_id, model, round(silver, 4) AS score, coalesce(cost, 0) AS cost
  FROM {{one_row_per_member}} LEFT JOIN costs USING (pat_id) WHERE pat_id IS NOT NULL AND silver IS NOT NULL
),
grouped AS (SELECT *, ntile(10) OVER (PARTITION BY model ORDER BY score, pat_id) AS decile FROM members),
sums AS (SELECT model, decile, count(*) AS n, sum(score) AS s, sum(cost) AS c FROM grouped GROUP BY ALL)
SELECT model, CAST(decile AS INTEGER) AS decile, n AS members, s / n AS mean_score, c / n AS mean_cost,
  s / nullif(sum(s) OVER m, 0) / nullif(c / nullif(sum(c) OVER m, 0), 0) AS predictive_ratio
FROM sums WINDOW m AS (PARTITION BY model)
