-- Bigrams of every distinct registry full name, by position.
WITH n AS (SELECT DISTINCT full_name FROM civil_registry WHERE length(full_name) >= 2)
SELECT full_name, CAST(i AS INTEGER) AS position, substr(full_name, i::INTEGER, 2) AS bigram
FROM n, range(1, length(n.full_name)) t(i)
