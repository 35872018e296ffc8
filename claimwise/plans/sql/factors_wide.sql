WITH RECURSIVE fw AS (
  SELECT model, variable, is_used,
    round(TRY_CAST(trim(platinum_level) AS DOUBLE), 4) AS platinum,
    round(TRY_CAST(trim(gold_level) AS DOUBLE), 4) AS gold,
    round(TRY_CAST(trim(silver_level) AS DOUBLE), 4) AS silver,
    round(TRY_CAST(trim(bronze_level) AS DOUBLE), 4) AS bronze,
    round(TRY_CAST(trim(catastrophic_level) AS DOUBLE), 4) AS catastrophic
  FROM model_factors WHERE model IS NOT NULL
)
SELECT model, variable, is_used, platinum, gold, silver, bronze, catastrophic FROM fw
