"""Structured Streaming jobs that update a warehouse as files arrive.

None uses a watermark, because rows may arrive days late and must not be dropped. Each job publishes once per
micro-batch and is idempotent if that micro-batch is replayed.
"""
