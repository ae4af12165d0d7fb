"""End-to-end jobs over a directory of recorded telemetry, grouped by subject.

A job is a function that takes (spark, data_dir) and returns its result. Jobs that write tables use
a new directory under `spark.checkpoint.dir` and return the rows read back from it. Streaming jobs
replay the recorded topics, stopping and resuming between input batches.
"""
