"""Tables updated incrementally by Structured Streaming as files arrive in the archive.

Snapshots can arrive days late and vehicle clocks can be skewed by a day, so any watermark would drop valid
rows, and without one Spark's state store would grow unbounded. State that grows over time is therefore stored
in Parquet, partitioned by key bucket and day, and each batch merges only into the partitions it affects.
State that is bounded by fleet size stays in the state store.
"""
