"""Structured Streaming jobs that incrementally update tables as files arrive.

Arbitrarily late data must still be processed, so there are no watermarks. Each micro-batch
commits only the rows it changes, under its batch ID, which makes replays after a restart
idempotent. A job stores its checkpoint alongside its tables in ``output``, since neither is
usable without the other.
"""
