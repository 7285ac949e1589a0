WITH w AS (SELECT run_id, id, min(write_ns) AS write_ns FROM probe_writes GROUP BY run_id, id),
     m AS (SELECT w.run_id, w.id, w.write_ns, min(s.seen_ns) AS first_seen_ns
           FROM w LEFT JOIN probe_sightings s
             ON s.run_id = w.run_id AND s.id = w.id AND s.seen_ns >= w.write_ns AND s.seen_ns <= w.write_ns + 60000000000
           GROUP BY w.run_id, w.id, w.write_ns)
SELECT run_id, id, write_ns, first_seen_ns, (first_seen_ns - write_ns) // 1000000 AS lag_ms FROM m
