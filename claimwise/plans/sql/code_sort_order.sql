WITH c AS (
  SELECT DISTINCT cc FROM (SELECT unnest([cc_1, cc_2, cc_3]) AS cc FROM hcc_map) WHERE cc IS NOT NULL
),
t AS (SELECT cc, replace(regexp_replace(CAST(cc AS VARCHAR), '\.0$', ''), '.', '_') AS t FROM c)
SELECT 'HHS_HCC' || lpad(split_part(t, '_', 1), 3, '0') || CASE WHEN strpos(t, '_') > 0 THEN '_' || substr(t, strpos(t, '_') + 1) ELSE '' END AS hcc, cc, CAST(row_number() OVER (ORDER BY cc) AS INTEGER) AS sort_index FROM t
