"""Structured Streaming jobs. Each reads landed rows as a file stream and merges every
micro-batch into a stored table with ``foreachBatch``. Offsets are kept in a checkpoint, so a
restart continues from the last committed one, and a batch that comes again after a stop
leaves the same table."""
