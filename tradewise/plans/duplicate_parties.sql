WITH names AS (SELECT regexp_replace(lower(description), '[^\p{L}\p{M}\p{Nd}]', '', 'g') AS name FROM parties),
     keys AS (SELECT name, count(*) AS parties FROM names WHERE name <> '' GROUP BY name)
SELECT a.name AS name_a, b.name AS name_b, a.parties AS parties_a, b.parties AS parties_b
FROM keys a JOIN keys b ON a.name < b.name WHERE damerau_levenshtein(a.name, b.name) = 1
UNION ALL SELECT name, name, parties, parties FROM keys WHERE parties > 1
