"""Streaming jobs that incrementally update stored tables as files land in the input tables.

Readings arrive weeks late and weather is backfilled for years, so no watermark is safe, and
without one Spark's state store would grow without bound. State is therefore kept in the stored
tables. A micro-batch reads only the affected days or stations and appends new rows; a day is
rewritten only if one of its existing rows changes.

Spark replays interrupted micro-batches, so every step here is idempotent. A job returns its table
once it has caught up; called again with the same `out_dir`, it resumes from its checkpoint. If
`every` is set to a trigger interval, such as "1 minute", it keeps running instead.
"""
