"""Structured Streaming jobs: scoring the tick topic, per-symbol features and grading state,
and serving tables kept current."""
