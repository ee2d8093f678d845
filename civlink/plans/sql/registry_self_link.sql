-- Pairs of different registry ids agreeing on the D04 or D05 keys.
WITH reg AS (
  SELECT national_id AS id, given_names, surnames, sex, birth_date,
         coalesce(nullif(full_name, ''), nullif(concat_ws(' ', surnames, given_names), '')) AS full_name
  FROM civil_registry
),
d04 AS (
  SELECT DISTINCT a.id AS id_a, b.id AS id_b, 'D04' AS rule FROM reg a JOIN reg b
    ON a.given_names = b.given_names AND a.surnames = b.surnames AND a.sex = b.sex AND a.birth_date = b.birth_date
  WHERE a.id < b.id
),
d05 AS (
  SELECT DISTINCT a.id AS id_a, b.id AS id_b, 'D05' AS rule FROM reg a JOIN reg b
    ON a.full_name = b.full_name AND a.sex = b.sex AND a.birth_date = b.birth_date
  WHERE a.id < b.id
)
SELECT id_a, id_b, list_sort(list(DISTINCT rule)) AS via FROM (SELECT * FROM d04 UNION ALL SELECT * FROM d05) GROUP BY id_a, id_b
