-- Buffer cache hit ratio of instance 2 per snapshot, from segment statistics.
WITH seg AS (
  SELECT snap_id, instance_number, sum(logical_reads_delta) AS lr, sum(physical_reads_delta) AS pr
  FROM (SELECT DISTINCT * FROM segment_deltas) GROUP BY snap_id, instance_number
),
cal AS (SELECT DISTINCT snap_id, instance_number, begin_interval_time, end_interval_time FROM snap_calendar)
SELECT cal.begin_interval_time AS begin_time, cal.end_interval_time AS end_time,
       100.0 * (1.0 - CASE WHEN seg.lr <> 0 THEN CAST(seg.pr AS DOUBLE) / CAST(seg.lr AS DOUBLE) END) AS average
FROM seg JOIN cal USING (snap_id, instance_number)
WHERE seg.instance_number = 2
