-- Key values of the guarded rules held by two or more registry rows.
WITH reg AS (
  SELECT mother_id, father_id, birth_date, sex,
         coalesce(initials, upper(array_to_string(regexp_extract_all(nullif(
           coalesce(nullif(full_name, ''), nullif(concat_ws(' ', surnames, given_names), '')), ''), '(\S)\S*', 1), ''))) AS initials
  FROM civil_registry
)
SELECT 'D07' AS rule, [mother_id, birth_date, sex] AS key_values, count(*) AS rows FROM reg
WHERE mother_id IS NOT NULL AND birth_date IS NOT NULL AND sex IS NOT NULL GROUP BY ALL HAVING count(*) >= 2
UNION ALL
SELECT 'D08', [father_id, birth_date, sex], count(*) FROM reg
WHERE father_id IS NOT NULL AND birth_date IS NOT NULL AND sex IS NOT NULL GROUP BY ALL HAVING count(*) >= 2
UNION ALL
SELECT 'D13', [mother_id, initials, sex], count(*) FROM reg
WHERE mother_id IS NOT NULL AND initials IS NOT NULL AND sex IS NOT NULL GROUP BY ALL HAVING count(*) >= 2
UNION ALL
SELECT 'D14', [father_id, initials, sex], count(*) FROM reg
WHERE father_id IS NOT NULL AND initials IS NOT NULL AND sex IS NOT NULL GROUP BY ALL HAVING count(*) >= 2
