WITH RECURSIVE flong AS (
  SELECT model, variable, is_used, 'Platinum' AS metal, round(TRY_CAST(trim(platinum_level) AS DOUBLE), 4) AS coeff, 2022 AS year FROM model_factors WHERE model IS NOT NULL
  UNION ALL
  SELECT model, variable, is_used, 'Gold' AS metal, round(TRY_CAST(trim(gold_level) AS DOUBLE), 4) AS coeff, 2022 AS year FROM model_factors WHERE model IS NOT NULL
  UNION ALL
  SELECT model, variable, is_used, 'Silver' AS metal, round(TRY_CAST(trim(silver_level) AS DOUBLE), 4) AS coeff, 2022 AS year FROM model_factors WHERE model IS NOT NULL
  UNION ALL
  SELECT model, variable, is_used, 'Bronze' AS metal, round(TRY_CAST(trim(bronze_level) AS DOUBLE), 4) AS coeff, 2022 AS year FROM model_factors WHERE model IS NOT NULL
  UNION ALL
  SELECT model, variable, is_used, 'Catastrophic' AS metal, round(TRY_CAST(trim(catastrophic_level) AS DOUBLE), 4) AS coeff, 2022 AS year FROM model_factors WHERE model IS NOT NULL
)
SELECT model, variable, is_used, metal, coeff, year FROM flong
