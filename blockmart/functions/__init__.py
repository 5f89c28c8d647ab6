"""Column-level building blocks: hex and integer codecs, UTC time helpers, amounts."""
