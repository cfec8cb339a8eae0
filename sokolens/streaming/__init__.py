"""Structured Streaming jobs that incrementally update warehouse tables as data lands.

Rows can arrive days late and none may be dropped, so no job can set a watermark. Spark's state store
would then grow without bound, so each job keeps its state in a partitioned table and merges each batch into it.

Each `start_...` function takes a streaming DataFrame and returns the running query. Without an
`interval`, it processes the available data and stops. On restart, it resumes from its checkpoint.
"""
