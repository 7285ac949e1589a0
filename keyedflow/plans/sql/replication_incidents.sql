-- Slow or missing replications of each write site, at most ten seconds apart, as incidents.
WITH w AS (
  SELECT run_id, id, min(write_ns) AS write_ns, min(site_id) AS site_id FROM probe_writes GROUP BY run_id, id
), s AS (
  SELECT run_id, id, min(seen_ns) AS seen_ns FROM probe_sightings GROUP BY run_id, id
), l AS (
  SELECT w.*, seen_ns, (seen_ns - write_ns) // 1000000 AS lag_ms, seen_ns IS NULL OR seen_ns - write_ns > 1000000000 AS slow
  FROM w LEFT JOIN s USING (run_id, id)
), g AS (
  SELECT *, coalesce(write_ns - lag(write_ns) OVER (PARTITION BY site_id ORDER BY write_ns) > 10000000000, TRUE)::INTEGER AS starts FROM l WHERE slow
), n AS (
  SELECT *, sum(starts) OVER (PARTITION BY site_id ORDER BY write_ns ROWS UNBOUNDED PRECEDING) AS incident FROM g
), i AS (
  SELECT site_id, min(write_ns) AS start_ns, max(write_ns) AS end_ns, count(*) AS slow_writes, count(*) FILTER (WHERE seen_ns IS NULL) AS never_seen,
    count(DISTINCT run_id) AS runs, max(lag_ms) AS worst_lag_ms
  FROM n GROUP BY site_id, incident
)
SELECT i.site_id, start_ns, end_ns, slow_writes, never_seen, runs,
  (SELECT count(*) FROM w WHERE w.site_id = i.site_id AND w.write_ns BETWEEN i.start_ns AND i.end_ns) AS writes, worst_lag_ms
FROM i
