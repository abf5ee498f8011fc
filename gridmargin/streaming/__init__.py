"""Structured Streaming jobs that incrementally update stored results as files arrive.

Rows can arrive weeks late and must not be dropped, so watermarks cannot be used to evict state.
Instead, state is kept in tables partitioned by week and a hash bucket of the zone, and each
micro-batch reads and rewrites only the affected partitions. Each table records its last committed
batch ID, so replaying a batch after a restart is idempotent.
"""
