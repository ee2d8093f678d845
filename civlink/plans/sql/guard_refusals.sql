-- Lines a guarded rule refused because the key is shared by several registry rows.
WITH
probe_lines AS (
  SELECT DISTINCT batch_id, line_no, national_id, given_names, surnames, full_name,
         sex, birth_date, mother_id, father_id
  FROM probe_records
),
lines AS (
  SELECT *, upper(array_to_string(regexp_extract_all(nullif(full_name, ''), '(\S)\S*', 1), '')) AS initials, CASE WHEN regexp_full_match(birth_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN CAST(try_cast(birth_date AS DATE) AS TIMESTAMP) END AS birth_ts
  FROM (SELECT batch_id, line_no, national_id, given_names, surnames, coalesce(nullif(full_name, ''), nullif(concat_ws(' ', surnames, given_names), '')) AS full_name,
               sex, birth_date, mother_id, father_id FROM probe_lines) x
),
reg AS (
  SELECT national_id AS registry_id, national_id, given_names, surnames, full_name, sex, birth_date,
         mother_id, father_id, coalesce(initials, upper(array_to_string(regexp_extract_all(nullif(full_name, ''), '(\S)\S*', 1), ''))) AS initials, CASE WHEN regexp_full_match(birth_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN CAST(try_cast(birth_date AS DATE) AS TIMESTAMP) END AS birth_ts
  FROM (SELECT national_id, given_names, surnames, coalesce(nullif(full_name, ''), nullif(concat_ws(' ', surnames, given_names), '')) AS full_name, sex, birth_date,
               mother_id, father_id, initials FROM civil_registry) x
)
SELECT 'D07' AS rule, l.batch_id, l.line_no, max(r.n) AS registry_rows
FROM (SELECT DISTINCT batch_id, line_no, mother_id, birth_date, sex FROM lines) l
JOIN (SELECT mother_id, birth_date, sex, count(*) AS n FROM reg GROUP BY ALL HAVING count(*) >= 2) r ON l.mother_id = r.mother_id AND l.birth_date = r.birth_date AND l.sex = r.sex
GROUP BY l.batch_id, l.line_no
UNION ALL
SELECT 'D08' AS rule, l.batch_id, l.line_no, max(r.n) AS registry_rows
FROM (SELECT DISTINCT batch_id, line_no, father_id, birth_date, sex FROM lines) l
JOIN (SELECT father_id, birth_date, sex, count(*) AS n FROM reg GROUP BY ALL HAVING count(*) >= 2) r ON l.father_id = r.father_id AND l.birth_date = r.birth_date AND l.sex = r.sex
GROUP BY l.batch_id, l.line_no
UNION ALL
SELECT 'D13' AS rule, l.batch_id, l.line_no, max(r.n) AS registry_rows
FROM (SELECT DISTINCT batch_id, line_no, mother_id, initials, sex FROM lines) l
JOIN (SELECT mother_id, initials, sex, count(*) AS n FROM reg GROUP BY ALL HAVING count(*) >= 2) r ON l.mother_id = r.mother_id AND l.initials = r.initials AND l.sex = r.sex
GROUP BY l.batch_id, l.line_no
UNION ALL
SELECT 'D14' AS rule, l.batch_id, l.line_no, max(r.n) AS registry_rows
FROM (SELECT DISTINCT batch_id, line_no, father_id, initials, sex FROM lines) l
JOIN (SELECT father_id, initials, sex, count(*) AS n FROM reg GROUP BY ALL HAVING count(*) >= 2) r ON l.father_id = r.father_id AND l.initials = r.initials AND l.sex = r.sex
GROUP BY l.batch_id, l.line_no
