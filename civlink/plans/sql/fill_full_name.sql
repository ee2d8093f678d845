-- Joined name parts and the filled full name of each distinct probe line.
WITH lines AS (SELECT DISTINCT batch_id, line_no, given_names, surnames, full_name FROM probe_records)
SELECT batch_id, line_no, concat_ws(' ', surnames, given_names) AS joined,
       coalesce(nullif(full_name, ''), nullif(concat_ws(' ', surnames, given_names), '')) AS full_name,
       (nullif(full_name, '') IS NULL AND nullif(concat_ws(' ', surnames, given_names), '') IS NOT NULL) AS filled
FROM lines
