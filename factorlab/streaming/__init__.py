"""Structured Streaming versions of the event and captured-output jobs.

Every stream writes through ``foreachBatch`` into tables keyed by batch id or
by record key, so a batch replayed after a failure rewrites exactly what it
wrote before; progress and operator state live in the checkpoint folder, so a
restarted query neither loses nor repeats input.
"""
