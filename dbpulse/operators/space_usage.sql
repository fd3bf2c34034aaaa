-- Space per segment as of its newest segment statistics row.
WITH s AS (
  SELECT obj_no, space_allocated_total, space_used_total,
         row_number() OVER (PARTITION BY obj_no ORDER BY snap_id DESC, instance_number DESC) AS rn
  FROM segment_deltas WHERE space_allocated_total IS NOT NULL
)
SELECT o.owner AS segment_owner, o.object_name AS segment_name, o.object_type AS segment_type,
       s.space_used_total AS used_space, s.space_allocated_total AS allocated_space,
       CAST(NULL AS DOUBLE) AS chain_pcent,
       CASE WHEN s.space_used_total <> 0 THEN s.space_allocated_total * 100.0 / s.space_used_total END AS alloc_pct_of_used
FROM s JOIN db_objects o ON o.object_id = s.obj_no
WHERE s.rn = 1
