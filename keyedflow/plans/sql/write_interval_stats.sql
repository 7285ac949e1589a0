-- Pacing of each probe run.
WITH w AS (SELECT run_id, id, min(write_ns) AS write_ns FROM probe_writes GROUP BY run_id, id),
     g AS (SELECT run_id, write_ns - lag(write_ns) OVER (PARTITION BY run_id ORDER BY write_ns, id) AS gap, write_ns FROM w)
SELECT run_id, count(*) AS writes, min(write_ns) AS first_write_ns, max(write_ns) AS last_write_ns,
       min(gap) AS min_gap_ns, max(gap) AS max_gap_ns,
       CASE WHEN count(*) > 1 THEN (max(write_ns) - min(write_ns))::DOUBLE / (count(*) - 1) END AS mean_gap_ns
FROM g GROUP BY run_id
