"""Structured Streaming jobs: running fact counts, incremental feed ingest, incremental geocoding.

Each job keeps a checkpoint, so a restarted query neither loses nor repeats
input, and publishes its result table after every micro-batch in a way that is
safe to repeat (a micro-batch rerun after a failure replaces its own output).
"""
