WITH RECURSIVE bands AS (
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
)
SELECT model, variable, sex, age_lo, age_hi FROM bands
