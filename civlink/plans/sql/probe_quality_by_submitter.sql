-- Per submitter and field: lines, NULLs, malformed values and redelivered lines.
WITH l AS (
  SELECT p.batch_id, p.line_no, count(*) AS deliveries, any_value(national_id) AS national_id, any_value(given_names) AS given_names,
         any_value(surnames) AS surnames, any_value(full_name) AS full_name, any_value(sex) AS sex, any_value(birth_date) AS birth_date,
         any_value(mother_id) AS mother_id, any_value(father_id) AS father_id
  FROM probe_records p GROUP BY p.batch_id, p.line_no
),
j AS (SELECT l.*, b.submitter FROM l JOIN probe_batches b ON b.batch_id = l.batch_id),
u AS (
  SELECT submitter, deliveries, f.field, f.v,
         CASE WHEN f.field IN ('national_id', 'mother_id', 'father_id') THEN f.v IS NOT NULL AND NOT regexp_full_match(f.v, '[0-9]{10}')
              WHEN f.field = 'birth_date' THEN f.v IS NOT NULL AND (NOT regexp_full_match(f.v, '(\d{4})-(\d{1,2})-(\d{1,2})(?:[ T](\d{1,2}):(\d{1,2})(?::(\d{1,2}))?)?')
                   OR try_cast(printf('%04d-%02d-%02d', try_cast(split_part(split_part(f.v, ' ', 1), '-', 1) AS INT), try_cast(split_part(split_part(f.v, ' ', 1), '-', 2) AS INT), try_cast(split_part(split_part(split_part(f.v, ' ', 1), '-', 3), 'T', 1) AS INT)) AS DATE) IS NULL)
         END AS bad
  FROM j, (VALUES ('national_id'), ('given_names'), ('surnames'), ('full_name'), ('sex'), ('birth_date'), ('mother_id'), ('father_id')) t(field)
  CROSS JOIN LATERAL (SELECT CASE t.field WHEN 'national_id' THEN j.national_id WHEN 'given_names' THEN j.given_names
        WHEN 'surnames' THEN j.surnames WHEN 'full_name' THEN j.full_name WHEN 'sex' THEN j.sex WHEN 'birth_date' THEN j.birth_date
        WHEN 'mother_id' THEN j.mother_id ELSE j.father_id END AS v, t.field AS field) f
)
SELECT submitter, field, count(*) AS lines, count(*) FILTER (WHERE v IS NULL) AS nulls,
       CASE WHEN field IN ('national_id', 'mother_id', 'father_id', 'birth_date') THEN count(*) FILTER (WHERE bad) END AS malformed,
       count(*) FILTER (WHERE deliveries > 1) AS redelivered
FROM u GROUP BY submitter, field
