"""Structured Streaming versions of the load jobs.

All state is stored in the warehouse tables. There is no watermark, so late data is never dropped, and
every micro-batch is an idempotent merge, so it is safe to retry after a crash.
"""
