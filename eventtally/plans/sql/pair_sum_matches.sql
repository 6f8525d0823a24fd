-- Position pairs i < j of each array whose values add up to 3, by a brute-force join on positions.
WITH e AS (
  SELECT array_id, CAST(generate_subscripts(vals, 1) - 1 AS BIGINT) AS pos, CAST(unnest(vals) AS BIGINT) AS v
  FROM int_arrays WHERE vals IS NOT NULL
)
SELECT a.array_id, a.pos AS i, b.pos AS j, a.v AS v_i, b.v AS v_j
FROM e a JOIN e b ON a.array_id = b.array_id AND a.pos < b.pos
WHERE a.v + b.v = 3
