"""Structured Streaming jobs: upsert transcript lines by id, and keep running speaker counts.

Both write through ``foreachBatch`` into tables partitioned by ``batch_id``. A batch reads the
stored state only from earlier batches (``batch_id < current``), so when Spark replays a batch
after a failure it recomputes exactly the same rows; readers drop the exact duplicates a replay
can leave. Together with the query's checkpoint this makes restarts lose nothing and count
nothing twice.
"""
