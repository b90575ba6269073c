"""Structured Streaming jobs that update tables incrementally.

Rows can be duplicated or arbitrarily late, so the jobs use no watermarks and never drop late data.
Each micro-batch is merged into the stored tables idempotently. Combined with Spark's
checkpointing, this makes results independent of arrival order, batch boundaries
and restarts. Run a job with the same `output_dir` to resume it.
"""
