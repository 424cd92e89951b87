"""Structured Streaming jobs for the live rating feed and prediction requests.

Each job is a class with ``start``, which returns the running query, and ``read``, which returns
the output written so far. Offsets and state are checkpointed in the job's output directory, so a
restarted job resumes with exactly-once semantics.

No job drops late events, so none sets a watermark by default. State is stored off-heap in RocksDB.
"""
