"""Structured Streaming jobs: the same results as the batch jobs, kept current from
file streams with checkpointed progress.

Every job writes through ``foreachBatch`` in an idempotent way (a replayed micro-batch
rewrites the same rows), so a restart from the checkpoint neither loses nor doubles
output. Stores keyed by thread or visitor are partitioned by a hash bucket of the key,
and a micro-batch rewrites only the buckets its rows touch.
"""
