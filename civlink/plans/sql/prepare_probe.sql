-- Distinct probe lines with filled full name, derived initials and parsed birth date.
WITH lines AS (
  SELECT DISTINCT batch_id, line_no, national_id, given_names, surnames,
         coalesce(nullif(full_name, ''), nullif(concat_ws(' ', surnames, given_names), '')) AS full_name,
         sex, birth_date, mother_id, father_id
  FROM probe_records
),
parts AS (
  SELECT *, regexp_extract(birth_date, '^(\d{4})-(\d{1,2})-(\d{1,2})(?:[ T](\d{1,2}):(\d{1,2})(?::(\d{1,2}))?)?$',
                           ['y', 'm', 'd', 'hh', 'mi', 'ss']) AS p
  FROM lines
)
SELECT batch_id, line_no, national_id, given_names, surnames, full_name, sex, birth_date,
       CASE WHEN p.y <> '' THEN try_cast(printf('%04d-%02d-%02d %02d:%02d:%02d',
            try_cast(p.y AS INT), try_cast(p.m AS INT), try_cast(p.d AS INT),
            coalesce(try_cast(p.hh AS INT), 0), coalesce(try_cast(p.mi AS INT), 0), coalesce(try_cast(p.ss AS INT), 0)) AS TIMESTAMP) END AS birth_ts,
       mother_id, father_id,
       upper(array_to_string(regexp_extract_all(nullif(full_name, ''), '(\S)\S*', 1), '')) AS initials
FROM parts
