-- Event shares of foreground wait time over totals derived from histogram deltas.
WITH d AS (
  SELECT event_name, wait_time_milli, wait_count,
         lag(wait_count) OVER (PARTITION BY instance_number, event_name, wait_time_milli ORDER BY snap_id) AS prev
  FROM wait_histogram
),
n AS (
  SELECT event_name, wait_time_milli,
         CAST(CASE WHEN wait_count < prev THEN wait_count ELSE wait_count - prev END AS HUGEINT) AS n
  FROM d WHERE prev IS NOT NULL
),
e AS (
  SELECT n.event_name AS event, c.wait_class, sum(n.n) AS w, sum(n.n * n.wait_time_milli) AS t
  FROM n JOIN (SELECT event_name, max(wait_class) AS wait_class FROM wait_histogram GROUP BY event_name) c
    ON c.event_name = n.event_name
  GROUP BY n.event_name, c.wait_class
),
k AS (
  SELECT event, wait_class, CASE WHEN w <> 0 THEN CAST(t AS DOUBLE) / CAST(w AS DOUBLE) END AS average_wait,
         CAST(t AS BIGINT) AS time_waited_fg
  FROM e
),
kept AS (
  SELECT * FROM k
  WHERE wait_class NOT IN ('Idle', 'Network', 'Other', 'Administrative', 'Configuration') AND average_wait > 0
)
SELECT event, wait_class, average_wait, time_waited_fg,
       CAST(sign(time_waited_fg) * ((20000 * abs(CAST(time_waited_fg AS HUGEINT)) + (SELECT sum(time_waited_fg) FROM kept))
            // (2 * (SELECT sum(time_waited_fg) FROM kept))) AS DOUBLE) / 100 AS pct
FROM kept
