-- A user name for each distinct registry full name.
SELECT DISTINCT full_name, replace(lower(full_name), ' ', '_') AS username
FROM civil_registry WHERE full_name IS NOT NULL
