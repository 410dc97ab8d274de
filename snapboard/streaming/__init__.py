"""Structured Streaming jobs over landed feed files and stored polls.

Each job reads files as they land (``readStream``), keeps its progress in a
checkpoint folder, and writes through ``foreachBatch`` into the same stores
the batch jobs use. Every write replaces whole poll minutes or whole
windows, so replaying a batch after a restart changes nothing.
"""
