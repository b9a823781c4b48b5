"""Individual steps of the report pipeline, for tracing where a row is modified or dropped."""
