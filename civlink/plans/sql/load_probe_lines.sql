-- Distinct probe lines of known batches, with batch details and the number of copies.
WITH l AS (
  SELECT batch_id, line_no, count(*) AS deliveries, any_value(received_at) AS received_at,
         any_value(national_id) AS national_id, any_value(given_names) AS given_names, any_value(surnames) AS surnames,
         any_value(full_name) AS full_name, any_value(sex) AS sex, any_value(birth_date) AS birth_date,
         any_value(mother_id) AS mother_id, any_value(father_id) AS father_id
  FROM probe_records GROUP BY batch_id, line_no
),
parts AS (
  SELECT *, regexp_extract(birth_date, '^(\d{4})-(\d{1,2})-(\d{1,2})(?:[ T](\d{1,2}):(\d{1,2})(?::(\d{1,2}))?)?$',
                           ['y', 'm', 'd', 'hh', 'mi', 'ss']) AS p
  FROM l
)
SELECT l.batch_id, l.line_no, b.submitter, b.received_at AS batch_received_at, l.received_at, l.deliveries,
       l.national_id, l.given_names, l.surnames, l.full_name, l.sex, l.birth_date,
       CASE WHEN p.y <> '' THEN try_cast(printf('%04d-%02d-%02d %02d:%02d:%02d',
            try_cast(p.y AS INT), try_cast(p.m AS INT), try_cast(p.d AS INT),
            coalesce(try_cast(p.hh AS INT), 0), coalesce(try_cast(p.mi AS INT), 0), coalesce(try_cast(p.ss AS INT), 0)) AS TIMESTAMP) END AS birth_ts,
       l.mother_id, l.father_id
FROM parts l JOIN probe_batches b ON b.batch_id = l.batch_id
