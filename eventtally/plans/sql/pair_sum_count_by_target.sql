-- Pairs i < j per array for every target from -10 to 10, by brute force over position pairs.
WITH e AS (
  SELECT array_id, CAST(generate_subscripts(vals, 1) - 1 AS BIGINT) AS pos, CAST(unnest(vals) AS BIGINT) AS v
  FROM int_arrays WHERE vals IS NOT NULL
),
sums AS (
  SELECT a.array_id, a.v + b.v AS s, count(*) AS c FROM e a JOIN e b ON a.array_id = b.array_id AND a.pos < b.pos
  WHERE a.v + b.v BETWEEN -10 AND 10 GROUP BY 1, 2
),
grid AS (SELECT array_id, CAST(t AS BIGINT) AS target FROM int_arrays, range(-10, 11) r(t))
SELECT g.array_id, g.target, coalesce(s.c, 0) AS pairs
FROM grid g LEFT JOIN sums s ON s.array_id = g.array_id AND s.s = g.target
