"""Tables maintained incrementally from an event stream.

Events can arrive weeks late and are never dropped, so no watermark could evict state from Spark's
state store. These jobs keep their state in time-partitioned Parquet tables instead. Each
micro-batch appends the new events, recomputes the affected hours, songs or sessions, and upserts
only those as a revision. Every step is idempotent, so replaying a batch after a failure causes no
data loss or duplicates.
"""
