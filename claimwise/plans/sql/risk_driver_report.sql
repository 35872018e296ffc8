WITH scored AS (SELECT * REPLACE (round(silver, 4) AS silver) FROM {{one_row_per_member}}),
leveled AS (
  SELECT *, CASE WHEN silver <= 1 THEN NULL WHEN silver <= 5 THEN '(1,5]' WHEN silver <= 10 THEN '(5,10]'
    WHEN silver <= 100 THEN '(' || CAST(ceil(silver / 10) * 10 - 10 AS INTEGER) || ',' || CAST(ceil(silver / 10) * 10 AS INTEGER) || ']'
    WHEN silver > 100 THEN '(100,Inf]' END AS level
  FROM scored
),
factors AS (
  SELECT l.level, b.variable, f.description, count(*) AS members, sum(b.silver) AS points
  FROM leveled l JOIN {{score_breakdown}} b
    ON b.pat_id IS NOT DISTINCT FROM l.pat_id AND b.model IS NOT DISTINCT FROM l.model AND b.pat_age IS NOT DISTINCT FROM l.pat_age
   AND b.pat_gender IS NOT DISTINCT FROM l.pat_gender AND b.is_used IS NOT DISTINCT FROM l.is_used
  JOIN factor_labels f ON f.variable = b.variable
  WHERE NOT contains(b.variable, 'AGE_LAST') AND NOT contains(b.variable, 'AGE0_MALE') AND NOT contains(b.variable, 'AGE1_MALE')
  GROUP BY ALL
),
ranked AS (SELECT *, row_number() OVER (PARTITION BY level ORDER BY members DESC, variable) AS position FROM factors)
SELECT r.level, CAST(position AS INTEGER) AS position, variable, description, members,
  members / (SELECT count(*) FROM leveled l WHERE l.level IS NOT DISTINCT FROM r.level) AS share, points
FROM ranked r WHERE position <= 5
