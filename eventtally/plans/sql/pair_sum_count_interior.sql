-- Number of interior-bound ordered pairs adding up to 3 per array, 0 when none.
WITH e AS (
  SELECT array_id, len(vals) AS n, CAST(generate_subscripts(vals, 1) - 1 AS BIGINT) AS pos, CAST(unnest(vals) AS BIGINT) AS v
  FROM int_arrays WHERE vals IS NOT NULL
),
m AS (
  SELECT a.array_id, count(*) AS c FROM e a JOIN e b ON a.array_id = b.array_id AND b.pos BETWEEN 1 AND b.n - 2
  WHERE a.v + b.v = 3 GROUP BY 1
)
SELECT t.array_id, coalesce(m.c, 0) AS pairs FROM int_arrays t LEFT JOIN m ON m.array_id = t.array_id
