"""Incremental versions of the load, labelling and lake jobs (Structured Streaming)."""
