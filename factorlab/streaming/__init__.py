"""Structured Streaming jobs over the vendor feed as it lands in a folder.

Every job reads the landing folder with the explicit feed schema, keeps its progress in a
checkpoint under the shared checkpoint folder, and writes through ``foreachBatch`` sinks that
append to keyed tables. A micro-batch replayed after a failure or restart appends the same rows again,
so results are exactly once.
"""
