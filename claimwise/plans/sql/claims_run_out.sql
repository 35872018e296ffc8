WITH first AS (
  SELECT deid_clm_id, clm_line_no, arg_min(srv_start_dt, loaded_at) AS srv_start_dt, min(loaded_at) AS loaded_at
  FROM claim_lines GROUP BY deid_clm_id, clm_line_no
), lagged AS (
  SELECT date_trunc('month', srv_start_dt)::DATE AS srv_month,
         CAST((year(loaded_at) - year(srv_start_dt)) * 12 + month(loaded_at) - month(srv_start_dt) AS INTEGER) AS lag_months
  FROM first
), counts AS (
  SELECT srv_month, lag_months, count(*) AS lines FROM lagged GROUP BY srv_month, lag_months
)
SELECT srv_month, lag_months, lines,
       sum(lines) OVER (PARTITION BY srv_month ORDER BY lag_months ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
         / sum(lines) OVER (PARTITION BY srv_month) AS cumulative_share
FROM counts
