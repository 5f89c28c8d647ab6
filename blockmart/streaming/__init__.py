"""Structured Streaming jobs that keep derived tables current as landed files arrive.

Each job reads a landed folder as a file stream with a fixed schema and
writes every micro-batch idempotently (insert-if-absent by key, or
recompute-and-replace the touched days), so a micro-batch replayed after a
failure or restart never double counts, and no unbounded streaming state is
kept: the target table itself is the state.
"""
