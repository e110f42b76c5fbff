"""Structured Streaming jobs that keep warehouse tables up to date as data arrives.

Each job takes a streaming DataFrame and returns configured writers, which the caller can
start with any trigger. The matching ``stream_`` function runs it on the landing zone input.

A micro-batch may be redelivered after a failure, so every sink is idempotent: it appends only
new keys, upserts complete state rows, or records the batch id with its commit.
"""
