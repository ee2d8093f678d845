-- Ad hoc exact linkage on national_id and birth_date.
WITH lines AS (SELECT DISTINCT batch_id, line_no, national_id, birth_date FROM probe_records)
SELECT DISTINCT l.batch_id, l.line_no, r.national_id AS registry_id
FROM lines l JOIN civil_registry r ON l.national_id = r.national_id AND l.birth_date = r.birth_date
