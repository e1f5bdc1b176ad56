"""Structured Streaming versions of the movement, demand, sales and purchase jobs.

Documents arrive as new Parquet files in landing folders. Each job is a streaming
query with its progress in a checkpoint, so it can be stopped and restarted at any
point; file sinks are exactly-once and upserts are idempotent per micro-batch.
"""
