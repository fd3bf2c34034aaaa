-- Statistics of the live session with the largest one, by display name.
WITH s AS (SELECT * FROM session_details WHERE kind = 'STATISTIC'),
top AS (
  SELECT instance_number, sid FROM s ORDER BY coalesce(value, 0) DESC, instance_number, sid LIMIT 1
)
SELECT display_name, CAST(sum(value) AS BIGINT) AS value
FROM s JOIN top USING (instance_number, sid) WHERE display_name IS NOT NULL GROUP BY display_name
