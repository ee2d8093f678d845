-- Exact stage: each line keeps the pairs of its first matching exact rule.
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
),
rule_D02 AS (
  SELECT DISTINCT l.batch_id, l.line_no, r.registry_id, 'D02' AS rule, 2 AS priority
  FROM lines l JOIN reg r ON l.national_id = r.national_id AND l.full_name = r.full_name
),
rule_D03 AS (
  SELECT DISTINCT l.batch_id, l.line_no, r.registry_id, 'D03' AS rule, 3 AS priority
  FROM lines l JOIN reg r ON l.national_id = r.national_id AND l.sex = r.sex AND l.birth_date = r.birth_date
),
rule_D04 AS (
  SELECT DISTINCT l.batch_id, l.line_no, r.registry_id, 'D04' AS rule, 4 AS priority
  FROM lines l JOIN reg r ON l.given_names = r.given_names AND l.surnames = r.surnames AND l.sex = r.sex AND l.birth_date = r.birth_date
),
rule_D05 AS (
  SELECT DISTINCT l.batch_id, l.line_no, r.registry_id, 'D05' AS rule, 5 AS priority
  FROM lines l JOIN reg r ON l.full_name = r.full_name AND l.sex = r.sex AND l.birth_date = r.birth_date
),
rule_D06 AS (
  SELECT DISTINCT l.batch_id, l.line_no, r.registry_id, 'D06' AS rule, 6 AS priority
  FROM lines l JOIN reg r ON l.national_id = r.national_id AND l.initials = r.initials AND l.sex = r.sex
),
rule_D07 AS (
  SELECT DISTINCT l.batch_id, l.line_no, r.registry_id, 'D07' AS rule, 7 AS priority
  FROM lines l JOIN (SELECT * FROM (SELECT *, count(*) OVER (PARTITION BY mother_id, birth_date, sex) AS n FROM reg) g WHERE n = 1) r ON l.mother_id = r.mother_id AND l.birth_date = r.birth_date AND l.sex = r.sex
),
rule_D08 AS (
  SELECT DISTINCT l.batch_id, l.line_no, r.registry_id, 'D08' AS rule, 8 AS priority
  FROM lines l JOIN (SELECT * FROM (SELECT *, count(*) OVER (PARTITION BY father_id, birth_date, sex) AS n FROM reg) g WHERE n = 1) r ON l.father_id = r.father_id AND l.birth_date = r.birth_date AND l.sex = r.sex
),
rule_D09 AS (
  SELECT DISTINCT l.batch_id, l.line_no, r.registry_id, 'D09' AS rule, 9 AS priority
  FROM lines l JOIN reg r ON l.mother_id = r.mother_id AND l.given_names = r.given_names AND l.surnames = r.surnames
),
rule_D10 AS (
  SELECT DISTINCT l.batch_id, l.line_no, r.registry_id, 'D10' AS rule, 10 AS priority
  FROM lines l JOIN reg r ON l.mother_id = r.mother_id AND l.full_name = r.full_name
),
rule_D11 AS (
  SELECT DISTINCT l.batch_id, l.line_no, r.registry_id, 'D11' AS rule, 11 AS priority
  FROM lines l JOIN reg r ON l.father_id = r.father_id AND l.given_names = r.given_names AND l.surnames = r.surnames
),
rule_D12 AS (
  SELECT DISTINCT l.batch_id, l.line_no, r.registry_id, 'D12' AS rule, 12 AS priority
  FROM lines l JOIN reg r ON l.father_id = r.father_id AND l.full_name = r.full_name
),
rule_D13 AS (
  SELECT DISTINCT l.batch_id, l.line_no, r.registry_id, 'D13' AS rule, 13 AS priority
  FROM lines l JOIN (SELECT * FROM (SELECT *, count(*) OVER (PARTITION BY mother_id, initials, sex) AS n FROM reg) g WHERE n = 1) r ON l.mother_id = r.mother_id AND l.initials = r.initials AND l.sex = r.sex
),
rule_D14 AS (
  SELECT DISTINCT l.batch_id, l.line_no, r.registry_id, 'D14' AS rule, 14 AS priority
  FROM lines l JOIN (SELECT * FROM (SELECT *, count(*) OVER (PARTITION BY father_id, initials, sex) AS n FROM reg) g WHERE n = 1) r ON l.father_id = r.father_id AND l.initials = r.initials AND l.sex = r.sex
),
exact_all AS (
  SELECT * FROM rule_D01
  UNION ALL SELECT * FROM rule_D02
  UNION ALL SELECT * FROM rule_D03
  UNION ALL SELECT * FROM rule_D04
  UNION ALL SELECT * FROM rule_D05
  UNION ALL SELECT * FROM rule_D06
  UNION ALL SELECT * FROM rule_D07
  UNION ALL SELECT * FROM rule_D08
  UNION ALL SELECT * FROM rule_D09
  UNION ALL SELECT * FROM rule_D10
  UNION ALL SELECT * FROM rule_D11
  UNION ALL SELECT * FROM rule_D12
  UNION ALL SELECT * FROM rule_D13
  UNION ALL SELECT * FROM rule_D14
),
exact AS (
  SELECT e.batch_id, e.line_no, e.registry_id, e.rule, e.priority
  FROM exact_all e
  JOIN (SELECT batch_id, line_no, min(priority) AS p FROM exact_all GROUP BY batch_id, line_no) b
    ON e.batch_id = b.batch_id AND e.line_no = b.line_no AND e.priority = b.p
)
SELECT batch_id, line_no, registry_id, rule FROM exact
