-- Bigram occurrences and vector length of every distinct registry full name.
WITH n AS (SELECT DISTINCT full_name FROM civil_registry WHERE length(full_name) >= 2),
b AS (SELECT full_name, substr(full_name, i::INTEGER, 2) AS bigram FROM n, range(1, length(n.full_name)) t(i)),
c AS (SELECT full_name, bigram, count(*) AS occurrences FROM b GROUP BY ALL)
SELECT full_name, bigram, occurrences, sqrt(sum(occurrences * occurrences) OVER (PARTITION BY full_name)) AS norm FROM c
