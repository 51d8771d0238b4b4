"""Structured Streaming forms of the operators: micro-batches upsert current tables that survive restarts."""
