WITH RECURSIVE demo AS (
  SELECT DISTINCT deid_mbr_id AS pat_id, mbr_gender AS pat_gender, mbr_birth_dt AS pat_birth_dt FROM eligibility
),
span AS (
  SELECT deid_mbr_id, min(cov_start_dt) AS first_start FROM eligibility
  WHERE deid_mbr_id IS NOT NULL GROUP BY deid_mbr_id
),
cohort0 AS (
  SELECT d.pat_id, s.first_start AS cov_start_dt, d.pat_gender, d.pat_birth_dt
  FROM demo d JOIN span s ON d.pat_id = s.deid_mbr_id
  WHERE s.first_start <= DATE '2021-06-01'
  UNION ALL
  SELECT pat_id, pat_birth_dt AS cov_start_dt, pat_gender, pat_birth_dt FROM demo
  WHERE pat_birth_dt >= DATE '2021-06-01'
),
cohort AS (
  SELECT pat_id, cov_start_dt, pat_gender, pat_birth_dt,
         CAST(year(DATE '2022-05-31') - year(pat_birth_dt) AS INTEGER) AS pat_age,
         CAST(12 * (year(DATE '2022-05-31') - year(cov_start_dt)) + (month(DATE '2022-05-31') - month(cov_start_dt)) AS INTEGER) AS enrol_duration
  FROM cohort0
  WHERE 12 * (year(DATE '2022-05-31') - year(cov_start_dt)) + (month(DATE '2022-05-31') - month(cov_start_dt)) > 0
),
dlong AS (
  SELECT DISTINCT pat_id, icd10 FROM (
    SELECT deid_pat_id AS pat_id, unnest([diag_cd_1, diag_cd_2, diag_cd_3, diag_cd_4, diag_cd_5]) AS icd10
    FROM claim_lines
  ) WHERE icd10 IS NOT NULL
),
mdiag AS (
  SELECT DISTINCT d.pat_id, d.icd10, c.pat_gender, c.pat_age FROM dlong d JOIN cohort c ON d.pat_id = c.pat_id
),
hx AS (
  SELECT icd10, age_cond, sex_cond, age_split, sex_split, unnest([cc_1, cc_2, cc_3]) AS cc
  FROM hcc_map WHERE valid_2022 = 'Y'
),
hy AS (
  SELECT *, replace(regexp_replace(CAST(cc AS VARCHAR), '\.0$', ''), '.', '_') AS t FROM hx WHERE cc IS NOT NULL
),
hmap AS (
  SELECT DISTINCT icd10, 'HHS_HCC' || lpad(split_part(t, '_', 1), 3, '0') || CASE WHEN strpos(t, '_') > 0 THEN '_' || substr(t, strpos(t, '_') + 1) ELSE '' END AS hcc,
         age_cond, upper(substr(sex_cond, 1, 1)) AS sex_cond, age_split, upper(substr(sex_split, 1, 1)) AS sex_split
  FROM hy
),
aconds AS (
  SELECT DISTINCT condition FROM (SELECT unnest([age_cond, age_split]) AS condition FROM hcc_map)
  WHERE condition IS NOT NULL
),
aform AS (
  SELECT condition,
    CASE WHEN regexp_matches(condition, '^\s*\d+\s*<=\s*age\s*<=\s*\d+\s*$') THEN 'between'
         WHEN regexp_matches(condition, '^\s*age\s*<\s*\d+\s*$') THEN 'below'
         WHEN regexp_matches(condition, '^\s*age\s*>=\s*\d+\s*$') THEN 'atleast'
         WHEN regexp_matches(condition, '^\s*age\s*=\s*\d+\s*$') THEN 'equal' END AS form,
    TRY_CAST(regexp_extract(condition, '(\d+)', 1) AS INTEGER) AS n1,
    TRY_CAST(regexp_extract(condition, '\d+\D+(\d+)', 1) AS INTEGER) AS n2
  FROM aconds
),
apar AS (
  SELECT condition,
    CASE WHEN form IN ('between', 'atleast', 'equal') THEN n1 END AS age_lo,
    CASE WHEN form IN ('between', 'atleast', 'equal') THEN true END AS lo_inclusive,
    CASE WHEN form = 'between' THEN n2 WHEN form IN ('below', 'equal') THEN n1 END AS age_hi,
    CASE WHEN form IN ('between', 'equal') THEN true WHEN form = 'below' THEN false END AS hi_inclusive
  FROM aform
),
assigned AS (
  SELECT DISTINCT m.pat_id, m.pat_age, m.pat_gender, h.hcc
  FROM mdiag m JOIN hmap h ON m.icd10 = h.icd10
  LEFT JOIN apar a1 ON a1.condition = h.age_cond
  LEFT JOIN apar a2 ON a2.condition = h.age_split
  WHERE (h.sex_cond IS NULL OR h.sex_cond = upper(substr(trim(m.pat_gender), 1, 1)))
    AND (h.sex_split IS NULL OR h.sex_split = upper(substr(trim(m.pat_gender), 1, 1)))
    AND (h.age_cond IS NULL OR (a1.age_lo IS NULL AND a1.age_hi IS NULL) OR (m.pat_age IS NOT NULL AND (a1.age_lo IS NULL OR CASE WHEN a1.lo_inclusive THEN m.pat_age >= a1.age_lo ELSE m.pat_age > a1.age_lo END) AND (a1.age_hi IS NULL OR CASE WHEN a1.hi_inclusive THEN m.pat_age <= a1.age_hi ELSE m.pat_age < a1.age_hi END)))
    AND (h.age_split IS NULL OR (a2.age_lo IS NULL AND a2.age_hi IS NULL) OR (m.pat_age IS NOT NULL AND (a2.age_lo IS NULL OR CASE WHEN a2.lo_inclusive THEN m.pat_age >= a2.age_lo ELSE m.pat_age > a2.age_lo END) AND (a2.age_hi IS NULL OR CASE WHEN a2.hi_inclusive THEN m.pat_age <= a2.age_hi ELSE m.pat_age < a2.age_hi END)))
),
hraw AS (
  SELECT hcc AS head, unnest(string_split(set_zero, ',')) AS item FROM hcc_hierarchy
),
hitems AS (
  SELECT replace(trim(head), '.', '_') AS h, replace(trim(item), '.', '_') AS i FROM hraw WHERE trim(item) <> ''
),
hpairs AS (
  SELECT DISTINCT 'HHS_HCC' || lpad(split_part(h, '_', 1), 3, '0') || CASE WHEN strpos(h, '_') > 0 THEN '_' || substr(h, strpos(h, '_') + 1) ELSE '' END AS hcc, 'HHS_HCC' || lpad(split_part(i, '_', 1), 3, '0') || CASE WHEN strpos(i, '_') > 0 THEN '_' || substr(i, strpos(i, '_') + 1) ELSE '' END AS set_zero FROM hitems
),
held AS (
  SELECT a.* FROM assigned a
  WHERE NOT EXISTS (
    SELECT 1 FROM assigned b JOIN hpairs p ON b.hcc = p.hcc
    WHERE b.pat_id = a.pat_id AND b.pat_age = a.pat_age
      AND b.pat_gender IS NOT DISTINCT FROM a.pat_gender AND p.set_zero = a.hcc
  )
),
bands AS (
  SELECT model, variable,
    CASE WHEN regexp_matches(variable, '^[MF]AGE_LAST_[0-9]+_([0-9]+|GT)$') THEN substr(variable, 1, 1)
         ELSE substr(regexp_extract(variable, '_(MALE|FEMALE)$', 1), 1, 1) END AS sex,
    CASE WHEN regexp_matches(variable, '^[MF]AGE_LAST_[0-9]+_([0-9]+|GT)$') THEN CAST(regexp_extract(variable, '^[MF]AGE_LAST_([0-9]+)_', 1) AS INTEGER)
         ELSE CAST(regexp_extract(variable, '^AGE([0-9]+)_', 1) AS INTEGER) END AS age_lo,
    CASE WHEN regexp_matches(variable, '^[MF]AGE_LAST_[0-9]+_[0-9]+$') THEN CAST(regexp_extract(variable, '_([0-9]+)$', 1) AS INTEGER)
         WHEN regexp_matches(variable, '^AGE[0-9]+_(MALE|FEMALE)$') THEN CAST(regexp_extract(variable, '^AGE([0-9]+)_', 1) AS INTEGER) END AS age_hi
  FROM age_sex_bands
  WHERE model <> 'Adult, Child, Infant'
    AND (regexp_matches(variable, '^[MF]AGE_LAST_[0-9]+_([0-9]+|GT)$') OR regexp_matches(variable, '^AGE[0-9]+_(MALE|FEMALE)$'))
),
asv0 AS (
  SELECT c.pat_id, b.model, c.pat_gender, c.pat_age, b.variable AS band_var,
         'ED_' || CAST(least(c.enrol_duration, 12) AS VARCHAR) AS ed_var
  FROM cohort c JOIN bands b
    ON b.sex = upper(substr(trim(c.pat_gender), 1, 1))
   AND c.pat_age >= b.age_lo AND (b.age_hi IS NULL OR c.pat_age <= b.age_hi)
),
asv AS (
  SELECT pat_id, model, pat_gender, pat_age, band_var AS variable, 1 AS value FROM asv0
  UNION
  SELECT pat_id, model, pat_gender, pat_age, ed_var AS variable, 1 AS value FROM asv0
),
rfill AS (
  SELECT row_no, formula,
    last_value(CASE WHEN trim(model) <> '' THEN model END IGNORE NULLS)
      OVER (ORDER BY row_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS model
  FROM model_formulas
),
rtext AS (
  SELECT row_no, model, regexp_replace(trim(formula), '\s+', ' ', 'g') AS f FROM rfill
),
rparts AS (
  SELECT row_no, model, f,
    regexp_matches(f, '^if .+ then .+$') AS shaped,
    regexp_extract(f, '^if (.+) then (.+)$', 1) AS cond,
    regexp_extract(f, '^if (.+) then (.+)$', 2) AS acts
  FROM rtext
),
rflags AS (
  SELECT *,
    regexp_matches(cond, '^[^\s=;]+ = 1( and [^\s=;]+ = 1)*$') AS is_all,
    regexp_matches(cond, '^[^\s=;]+ = 1( or [^\s=;]+ = 1)+$') AS is_any,
    regexp_matches(acts, '^([^\s=;]+ = 1;|do;( [^\s=;]+ = [01];)+ end;)$') AS acts_ok
  FROM rparts
),
rules AS (
  SELECT row_no AS rule_id, model,
    CASE WHEN shaped AND (is_all OR is_any) AND acts_ok THEN
      CASE WHEN is_all THEN regexp_extract_all(cond, '([^\s=;]+) = 1', 1) ELSE CAST([] AS VARCHAR[]) END END AS all_of,
    CASE WHEN shaped AND (is_all OR is_any) AND acts_ok THEN
      CASE WHEN is_any AND NOT is_all THEN regexp_extract_all(cond, '([^\s=;]+) = 1', 1) ELSE CAST([] AS VARCHAR[]) END END AS any_of,
    CASE WHEN shaped AND (is_all OR is_any) AND acts_ok THEN regexp_extract_all(acts, '([^\s=;]+) = 1;', 1) END AS set_vars,
    CASE WHEN shaped AND (is_all OR is_any) AND acts_ok THEN regexp_extract_all(acts, '([^\s=;]+) = 0;', 1) END AS zero_vars,
    coalesce(shaped AND (is_all OR is_any) AND acts_ok, false) AS parsed
  FROM rflags
),
prules AS (
  SELECT model, rule_id, all_of, any_of, set_vars, zero_vars,
         row_number() OVER (PARTITION BY model ORDER BY rule_id) AS k
  FROM rules WHERE parsed AND model IS NOT NULL
),
nrules AS (SELECT model, max(k) AS nk FROM prules GROUP BY model),
mflags AS (
  SELECT p.pat_id, p.model, f.flags
  FROM (SELECT DISTINCT pat_id, model FROM asv) p
  JOIN (SELECT pat_id, list(DISTINCT hcc) AS flags FROM held GROUP BY pat_id) f ON p.pat_id = f.pat_id
),
fold AS (
  SELECT pat_id, model, 0 AS step, flags FROM mflags
  UNION ALL
  SELECT f.pat_id, f.model, f.step + 1,
    CASE WHEN (len(r.all_of) = 0 OR list_has_all(f.flags, r.all_of))
           AND (len(r.any_of) = 0 OR list_has_any(f.flags, r.any_of))
         THEN list_distinct(list_concat(list_filter(f.flags, lambda x: NOT list_contains(r.zero_vars, x)), r.set_vars))
         ELSE f.flags END
  FROM fold f JOIN prules r ON r.model = f.model AND r.k = f.step + 1
),
folded AS (
  SELECT f.pat_id, f.model, f.flags FROM fold f LEFT JOIN nrules n ON n.model = f.model
  WHERE f.step = coalesce(n.nk, 0)
),
rule_vars AS (
  SELECT DISTINCT pat_id, model, variable FROM (SELECT pat_id, model, unnest(flags) AS variable FROM folded)
)
SELECT pat_id, model, variable FROM rule_vars
