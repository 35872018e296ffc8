WITH old_members AS (SELECT DISTINCT pat_id, pat_gender, pat_age FROM {{enrollment_cohort 2021-01-01 2021-12-31}}),
-- The latest day on which each code was coded for a member.
codes AS (
  SELECT deid_pat_id AS pat_id, icd10, max(srv_start_dt) AS seen FROM (
    SELECT deid_pat_id, srv_start_dt, unnest([diag_cd_1, diag_cd_2, diag_cd_3, diag_cd_4, diag_cd_5]) AS icd10
    FROM claim_lines WHERE srv_start_dt BETWEEN DATE '2021-01-01' AND DATE '2021-12-31'
  ) GROUP BY ALL
),
bounds AS (SELECT condition, age_lo, lo_inclusive, age_hi, hi_inclusive FROM {{parse_age_conditions}}),
matched AS (
  SELECT m.pat_id, h.hcc, max(c.seen) AS last_seen
  FROM codes c JOIN old_members m USING (pat_id) JOIN {{build_hcc_map}} h USING (icd10)
  LEFT JOIN bounds a ON a.condition = h.age_cond LEFT JOIN bounds b ON b.condition = h.age_split
  WHERE (h.sex_cond IS NULL OR h.sex_cond = upper(substr(trim(m.pat_gender), 1, 1)))
    AND (h.sex_split IS NULL OR h.sex_split = upper(substr(trim(m.pat_gender), 1, 1)))
    AND coalesce(CASE WHEN a.lo_inclusive THEN m.pat_age >= a.age_lo ELSE m.pat_age > a.age_lo END, a.age_lo IS NULL)
    AND coalesce(CASE WHEN a.hi_inclusive THEN m.pat_age <= a.age_hi ELSE m.pat_age < a.age_hi END, a.age_hi IS NULL)
    AND coalesce(CASE WHEN b.lo_inclusive THEN m.pat_age >= b.age_lo ELSE m.pat_age > b.age_lo END, b.age_lo IS NULL)
    AND coalesce(CASE WHEN b.hi_inclusive THEN m.pat_age <= b.age_hi ELSE m.pat_age < b.age_hi END, b.age_hi IS NULL)
  GROUP BY ALL
),
coded AS (SELECT DISTINCT pat_id, hcc FROM {{assign_hcc 2022-01-01 2022-12-31}}),
covered AS (SELECT * FROM coded UNION SELECT c.pat_id, p.set_zero FROM coded c JOIN {{build_hierarchy}} p USING (hcc)),
held AS (SELECT DISTINCT pat_id, hcc FROM {{apply_hierarchy 2021-01-01 2021-12-31}})
SELECT h.pat_id, h.hcc, m.last_seen, f.silver
FROM held h JOIN matched m USING (pat_id, hcc)
LEFT JOIN {{one_row_per_member 2022-01-01 2022-12-31}} s ON s.pat_id = h.pat_id
LEFT JOIN {{factors_wide}} f ON f.variable = h.hcc AND f.is_used = 'Y' AND f.model = s.model
WHERE h.pat_id IN (SELECT pat_id FROM {{enrollment_cohort 2022-01-01 2022-12-31}} WHERE pat_id IS NOT NULL)
  AND NOT EXISTS (SELECT 1 FROM covered c WHERE c.pat_id = h.pat_id AND c.hcc = h.hcc)
