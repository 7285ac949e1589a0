-- Writes that no other site had yet, at the worst moment of each minute in which their site wrote.
WITH w AS (
  SELECT run_id, id, min(write_ns) AS write_ns, min(site_id) AS site_id FROM probe_writes GROUP BY run_id, id
), s AS (
  SELECT run_id, id, min(seen_ns) AS seen_ns FROM probe_sightings GROUP BY run_id, id
), r AS (
  SELECT run_id, max(at_ns) AS run_end_ns
  FROM (SELECT run_id, write_ns AS at_ns FROM probe_writes UNION ALL SELECT run_id, seen_ns FROM probe_sightings) GROUP BY run_id
), e AS (
  SELECT site_id, write_ns, coalesce(seen_ns, run_end_ns) AS safe_ns FROM w LEFT JOIN s USING (run_id, id) JOIN r USING (run_id)
), m AS (
  SELECT DISTINCT site_id, write_ns // 60000000000 * 60000000000 AS start_ns FROM w
), moments AS (
  SELECT site_id, start_ns, start_ns AS at_ns FROM m
  UNION SELECT site_id, write_ns // 60000000000 * 60000000000, write_ns FROM e
), levels AS (
  SELECT o.site_id, o.start_ns, o.at_ns, count(e.write_ns) AS open
  FROM moments o LEFT JOIN e ON e.site_id = o.site_id AND e.write_ns <= o.at_ns AND e.safe_ns > o.at_ns GROUP BY ALL
), waits AS (
  SELECT m.site_id, m.start_ns, max(least(e.safe_ns, m.start_ns + 60000000000) - e.write_ns) // 1000000 AS longest_wait_ms
  FROM m JOIN e ON e.site_id = m.site_id AND e.write_ns < m.start_ns + 60000000000 AND e.safe_ns > m.start_ns AND e.safe_ns > e.write_ns GROUP BY ALL
)
SELECT site_id, make_timestamptz(start_ns // 1000) AS minute_start, max(open) AS exposed_writes, any_value(longest_wait_ms) AS longest_wait_ms
FROM levels LEFT JOIN waits USING (site_id, start_ns) GROUP BY site_id, start_ns
