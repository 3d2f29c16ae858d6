"""Structured Streaming jobs that incrementally update stored tables as feed files arrive.

Corrections can arrive weeks late and must still be applied, so there is no watermark, and Spark's state store would
grow without bound. The stored table therefore serves as the state: each micro-batch reads and upserts only the
affected keys. Every step is idempotent, so replaying a batch after a crash causes no data loss or duplicates.
"""
