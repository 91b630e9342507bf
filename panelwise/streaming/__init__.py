"""Structured Streaming jobs that keep warehouse tables current as files land.

Snapshot rows arrive as files in a landing folder.  A file stream source
takes each delivery as one micro-batch, and ``foreachBatch``
sinks stage each batch and replace whole snapshots in Parquet tables, so a
replayed batch after a restart rewrites the same partitions with the same
rows.  Progress lives in the checkpoint location, which must be on shared
storage on a cluster.
"""
