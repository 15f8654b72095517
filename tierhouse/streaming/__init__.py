"""Structured Streaming jobs that incrementally update warehouse tables.

Job state lives in Spark's state store. Each micro-batch accesses only its own keys and writes only what it
changed. These jobs accept arbitrarily late data, so no watermark bounds the state.
"""
