-- Registry rows whose national id occurs in exactly one row.
SELECT * FROM civil_registry
WHERE national_id IN (SELECT national_id FROM civil_registry GROUP BY national_id HAVING count(*) = 1)
