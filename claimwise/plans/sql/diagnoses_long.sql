WITH RECURSIVE dlong AS (
  SELECT DISTINCT pat_id, icd10 FROM (
    SELECT deid_pat_id AS pat_id, unnest([diag_cd_1, diag_cd_2, diag_cd_3, diag_cd_4, diag_cd_5]) AS icd10
    FROM claim_lines
  ) WHERE icd10 IS NOT NULL
)
SELECT pat_id, icd10 FROM dlong
