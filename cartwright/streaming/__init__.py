"""Structured Streaming jobs that keep the batch results current as rows arrive.

Each job reads a file source as a stream and hands every micro-batch to a ``foreachBatch``
sink. The sink merges the batch into a table published as whole versions
(``sources.versioned``), using the micro-batch id as the version: a batch replayed after a
restart finds its version committed and does nothing, and the checkpoint makes the source
resume after the last committed batch. Row-level decisions (winner per key, highest lsn)
depend only on the data, never on arrival, so any batching ends at the batch result.
"""
