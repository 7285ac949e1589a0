"""Structured Streaming jobs: restartable ingest into keyed tables, stream-stream lag joins
and windowed counts.  Every query keeps its progress in a checkpoint folder and writes each
micro-batch to a location named by its batch id, so a replayed batch replaces its own output
and a restart neither loses nor repeats rows."""
