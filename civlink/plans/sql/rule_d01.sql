-- Pairs of exact rule D01 on its own, without the cascade.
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
),
rule_D01 AS (
  SELECT DISTINCT l.batch_id, l.line_no, r.registry_id, 'D01' AS rule, 1 AS priority
  FROM lines l JOIN reg r ON l.national_id = r.national_id AND l.given_names = r.given_names AND l.surnames = r.surnames
)
SELECT batch_id, line_no, registry_id, rule FROM rule_D01
