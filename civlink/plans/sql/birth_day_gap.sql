-- Smallest birth-date distance in days of each reviewed pair.
WITH
lines AS (
  SELECT DISTINCT batch_id, line_no, given_names, surnames,
         coalesce(nullif(full_name, ''), nullif(concat_ws(' ', surnames, given_names), '')) AS full_name,
         CASE WHEN regexp_full_match(birth_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN CAST(try_cast(birth_date AS DATE) AS TIMESTAMP) END AS birth_ts
  FROM probe_records
),
reg AS (
  SELECT national_id AS registry_id, given_names, surnames,
         coalesce(nullif(full_name, ''), nullif(concat_ws(' ', surnames, given_names), '')) AS full_name,
         CASE WHEN regexp_full_match(birth_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN CAST(try_cast(birth_date AS DATE) AS TIMESTAMP) END AS birth_ts
  FROM civil_registry
),
pairs AS (
  SELECT v.review_id, v.verdict, l.given_names AS pg, l.surnames AS ps, l.full_name AS pf, l.birth_ts AS pt,
         r.given_names AS rg, r.surnames AS rs, r.full_name AS rf, r.birth_ts AS rt
  FROM clerical_reviews v
  JOIN lines l ON l.batch_id = v.batch_id AND l.line_no = v.line_no
  JOIN reg r ON r.registry_id = v.national_id
)
SELECT review_id, min(abs(epoch(pt) - epoch(rt)) / 86400.0) AS day_gap FROM pairs GROUP BY review_id
