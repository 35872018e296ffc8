WITH p AS (SELECT DISTINCT code AS icd10, short_desc FROM icd_dictionary)
SELECT icd10, short_desc, count(*) OVER (PARTITION BY icd10) AS n_texts FROM p
