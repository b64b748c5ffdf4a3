"""Structured Streaming jobs: live counters, hourly trends, incremental features and rankings.

Every job reads an append-only folder of Parquet files as a stream, keeps
its running state in Spark's checkpointed state store, and publishes
through ``foreachBatch`` into a per-batch folder of the sink. A micro-batch
that is re-run after a failure writes a newer attempt that readers take in
place of the earlier one, so the published result never counts a row twice
or loses one across stops and restarts, and nothing is deleted.
"""
