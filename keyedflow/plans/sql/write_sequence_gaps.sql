-- Runs of ids each probe run skipped between 1 and its greatest written id.
WITH ids AS (SELECT DISTINCT run_id, id FROM probe_writes WHERE id >= 1),
     p AS (SELECT run_id, id, coalesce(lag(id) OVER (PARTITION BY run_id ORDER BY id), 0) AS prev FROM ids)
SELECT run_id, prev + 1 AS gap_start, id - 1 AS gap_end, id - prev - 1 AS missing FROM p WHERE id - prev > 1
