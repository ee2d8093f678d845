-- Stored registry initials next to those derived from the full name.
WITH r AS (SELECT DISTINCT national_id, full_name, initials FROM civil_registry),
d AS (SELECT *, upper(array_to_string(regexp_extract_all(nullif(full_name, ''), '(\S)\S*', 1), '')) AS derived FROM r)
SELECT national_id, full_name, initials, derived, derived = initials AS agrees FROM d
