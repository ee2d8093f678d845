-- Name distances and score of every reviewed pair, best registry row per review.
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
),
b AS (SELECT review_id, verdict, CASE WHEN length(pg) >= 2 THEN list_transform(range(1, length(pg)), lambda i: substr(pg, i::INTEGER, 2)) END AS pgb, CASE WHEN length(ps) >= 2 THEN list_transform(range(1, length(ps)), lambda i: substr(ps, i::INTEGER, 2)) END AS psb, CASE WHEN length(pf) >= 2 THEN list_transform(range(1, length(pf)), lambda i: substr(pf, i::INTEGER, 2)) END AS pfb, CASE WHEN length(rg) >= 2 THEN list_transform(range(1, length(rg)), lambda i: substr(rg, i::INTEGER, 2)) END AS rgb, CASE WHEN length(rs) >= 2 THEN list_transform(range(1, length(rs)), lambda i: substr(rs, i::INTEGER, 2)) END AS rsb, CASE WHEN length(rf) >= 2 THEN list_transform(range(1, length(rf)), lambda i: substr(rf, i::INTEGER, 2)) END AS rfb FROM pairs),
d AS (SELECT review_id, verdict, CASE WHEN pgb IS NULL OR rgb IS NULL THEN 1.0 ELSE 1.0 - CAST(list_sum(list_transform(pgb, lambda x: len(list_filter(rgb, lambda y: y = x)))) AS DOUBLE) / sqrt(CAST(list_sum(list_transform(pgb, lambda x: len(list_filter(pgb, lambda y: y = x)))) AS DOUBLE)) / sqrt(CAST(list_sum(list_transform(rgb, lambda x: len(list_filter(rgb, lambda y: y = x)))) AS DOUBLE)) END AS given_dist, CASE WHEN psb IS NULL OR rsb IS NULL THEN 1.0 ELSE 1.0 - CAST(list_sum(list_transform(psb, lambda x: len(list_filter(rsb, lambda y: y = x)))) AS DOUBLE) / sqrt(CAST(list_sum(list_transform(psb, lambda x: len(list_filter(psb, lambda y: y = x)))) AS DOUBLE)) / sqrt(CAST(list_sum(list_transform(rsb, lambda x: len(list_filter(rsb, lambda y: y = x)))) AS DOUBLE)) END AS surname_dist, CASE WHEN pfb IS NULL OR rfb IS NULL THEN 1.0 ELSE 1.0 - CAST(list_sum(list_transform(pfb, lambda x: len(list_filter(rfb, lambda y: y = x)))) AS DOUBLE) / sqrt(CAST(list_sum(list_transform(pfb, lambda x: len(list_filter(pfb, lambda y: y = x)))) AS DOUBLE)) / sqrt(CAST(list_sum(list_transform(rfb, lambda x: len(list_filter(rfb, lambda y: y = x)))) AS DOUBLE)) END AS full_dist FROM b),
s AS (SELECT *, least(full_dist, (given_dist + surname_dist) / 2) AS score FROM d)
SELECT review_id, verdict, arg_min(given_dist, score) AS given_dist, arg_min(surname_dist, score) AS surname_dist,
       arg_min(full_dist, score) AS full_dist, min(score) AS score
FROM s GROUP BY review_id, verdict
