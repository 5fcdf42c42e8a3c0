"""Structured Streaming jobs that incrementally update tables from trips and feed pulls.

Rows can arrive arbitrarily late and must not be dropped, so no watermark can bound a state store.
The jobs keep their state in tables instead, partitioned by date or by a hash of the key. Each
batch shuffles only the state for its own keys and rewrites only partitions with changed rows.
"""
