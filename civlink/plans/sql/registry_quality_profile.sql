-- Per registry column: rows, NULLs, blank values, distinct values, placeholders, unreadable dates.
WITH u AS (
  SELECT f.column_name, f.v FROM civil_registry r,
  LATERAL (VALUES ('national_id', r.national_id), ('given_names', r.given_names), ('surnames', r.surnames),
                  ('full_name', r.full_name), ('sex', r.sex), ('birth_date', r.birth_date), ('mother_id', r.mother_id),
                  ('father_id', r.father_id), ('initials', r.initials), ('death_date', r.death_date),
                  ('birth_place', r.birth_place), ('remarks', r.remarks)) f(column_name, v)
)
SELECT column_name, count(*) AS rows, count(*) FILTER (WHERE v IS NULL) AS nulls,
       count(*) FILTER (WHERE regexp_full_match(v, '[ \t\n\r\f\x0b]*')) AS empties,
       count(DISTINCT v) AS distinct_values,
       CASE WHEN column_name IN ('national_id', 'mother_id', 'father_id') THEN count(*) FILTER (WHERE v = '0000000000')
            WHEN column_name = 'birth_date' THEN count(*) FILTER (WHERE v = '1900-01-01') END AS placeholder,
       CASE WHEN column_name IN ('birth_date', 'death_date') THEN count(*) FILTER (WHERE v IS NOT NULL AND (
            NOT regexp_full_match(v, '(\d{4})-(\d{1,2})-(\d{1,2})(?:[ T](\d{1,2}):(\d{1,2})(?::(\d{1,2}))?)?')
            OR try_cast(printf('%04d-%02d-%02d', try_cast(split_part(split_part(v, ' ', 1), '-', 1) AS INT), try_cast(split_part(split_part(v, ' ', 1), '-', 2) AS INT), try_cast(split_part(split_part(split_part(v, ' ', 1), '-', 3), 'T', 1) AS INT)) AS DATE) IS NULL)) END AS unreadable
FROM u GROUP BY column_name
