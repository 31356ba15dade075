"""Structured Streaming jobs for the live side of notifications.

Sources are the stored tables read as file streams; sinks are Parquet
folders written by ``foreachBatch`` into one sub-folder per micro-batch
(``batch_id=N``) in overwrite mode, so a batch replayed after a failure
replaces its own output instead of adding to it.  Readers combine the
batches with an idempotent rule (min, or first per key).
"""
