-- Ordered position pairs with the second position interior whose values add up to 3.
WITH e AS (
  SELECT array_id, len(vals) AS n, CAST(generate_subscripts(vals, 1) - 1 AS BIGINT) AS pos, CAST(unnest(vals) AS BIGINT) AS v
  FROM int_arrays WHERE vals IS NOT NULL
)
SELECT a.array_id, a.pos AS i, b.pos AS j, a.v AS v_i, b.v AS v_j
FROM e a JOIN e b ON a.array_id = b.array_id AND b.pos BETWEEN 1 AND b.n - 2
WHERE a.v + b.v = 3
