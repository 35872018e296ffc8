WITH scored AS (SELECT * FROM {{one_row_per_member}}),
factors AS (
  SELECT model, variable, is_used,
    round(TRY_CAST(trim(platinum_level) AS DOUBLE), 4) AS platinum, round(TRY_CAST(trim(gold_level) AS DOUBLE), 4) AS gold,
    round(TRY_CAST(trim(silver_level) AS DOUBLE), 4) AS silver, round(TRY_CAST(trim(bronze_level) AS DOUBLE), 4) AS bronze,
    round(TRY_CAST(trim(catastrophic_level) AS DOUBLE), 4) AS catastrophic
  FROM drug_factors
),
drugs AS (
  SELECT s.pat_id, list(f.variable ORDER BY f.variable) AS rx_variables, sum(f.platinum) AS platinum, sum(f.gold) AS gold,
         sum(f.silver) AS silver, sum(f.bronze) AS bronze, sum(f.catastrophic) AS catastrophic
  FROM scored s JOIN (SELECT DISTINCT pat_id, 'RXC_' || rxc AS variable FROM {{member_rx_classes}}) c USING (pat_id)
  JOIN factors f ON f.model = s.model AND f.is_used = s.is_used AND f.variable = c.variable GROUP BY s.pat_id
)
SELECT s.pat_id, model, pat_gender, pat_age, is_used, coalesce(rx_variables, []) AS rx_variables,
  round(coalesce(s.platinum + d.platinum, s.platinum, d.platinum), 4) AS platinum,
  round(coalesce(s.gold + d.gold, s.gold, d.gold), 4) AS gold,
  round(coalesce(s.silver + d.silver, s.silver, d.silver), 4) AS silver,
  round(coalesce(s.bronze + d.bronze, s.bronze, d.bronze), 4) AS bronze,
  round(coalesce(s.catastrophic + d.catastrophic, s.catastrophic, d.catastrophic), 4) AS catastrophic
FROM scored s LEFT JOIN drugs d USING (pat_id)
