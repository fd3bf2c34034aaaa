-- Cached plan lines whose actual and estimated rows differ tenfold or more.
WITH l AS (
  SELECT sql_id, plan_hash_value, child_number, id, operation, options, object_name,
         CAST(greatest(cardinality * last_starts, 1) AS BIGINT) AS est_rows,
         CAST(greatest(last_output_rows, 1) AS BIGINT) AS actual_rows
  FROM plan_lines
  WHERE plan_source = 'cursor' AND cardinality IS NOT NULL AND last_starts IS NOT NULL
    AND last_output_rows IS NOT NULL
)
SELECT *, CAST(greatest(est_rows, actual_rows) AS DOUBLE) / CAST(least(est_rows, actual_rows) AS DOUBLE) AS ratio,
       CASE WHEN actual_rows > est_rows THEN 'under' ELSE 'over' END AS direction
FROM l
WHERE CAST(greatest(est_rows, actual_rows) AS DOUBLE) / CAST(least(est_rows, actual_rows) AS DOUBLE) >= 10
