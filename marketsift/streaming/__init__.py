"""Streaming jobs that update stored tables as new files arrive.

Corrections and late articles are accepted regardless of age, so no stream uses a watermark. Each
``start_*`` function returns a running query, and a companion function reads that stream's table.
Every batch is applied through idempotent upserts, appended to a journal under its batch ID, or
written through Spark's file sink, so a stopped stream resumes from its checkpoint without losing
or duplicating rows.
"""
