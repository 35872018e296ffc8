WITH before AS (SELECT * FROM {{one_row_per_member 2021-01-01 2021-12-31}} WHERE pat_id IS NOT NULL),
after AS (SELECT * FROM {{one_row_per_member 2022-01-01 2022-12-31}} WHERE pat_id IS NOT NULL)
SELECT pat_id, b.model AS model_before, round(b.silver, 4) AS silver_before,
       a.model AS model_after, round(a.silver, 4) AS silver_after, round(a.silver - b.silver, 4) AS change
FROM before b FULL JOIN after a USING (pat_id)
