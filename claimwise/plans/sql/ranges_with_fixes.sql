SELECT seq, section, range_start, range_end,
  CASE WHEN length(range_start) = 5 AND substr(range_start, 5, 1) BETWEEN 'A' AND 'Z' THEN substr(range_start, 5, 1) ELSE substr(range_start, 1, 1) END AS start_class, CASE WHEN length(range_end) = 5 AND substr(range_end, 5, 1) BETWEEN 'A' AND 'Z' THEN substr(range_end, 5, 1) ELSE substr(range_end, 1, 1) END AS end_class,
  (CASE WHEN length(range_start) = 5 AND substr(range_start, 5, 1) BETWEEN 'A' AND 'Z' THEN substr(range_start, 5, 1) ELSE substr(range_start, 1, 1) END) IS DISTINCT FROM (CASE WHEN length(range_end) = 5 AND substr(range_end, 5, 1) BETWEEN 'A' AND 'Z' THEN substr(range_end, 5, 1) ELSE substr(range_end, 1, 1) END) AS spans_classes
FROM (
  SELECT seq, section, range_start, range_end FROM proc_ranges
  UNION
  SELECT CAST(NULL AS INTEGER), section, range_start, range_end FROM range_fixes
)
