"""Structured Streaming jobs: one checkpoint location per query, idempotent sinks.

Every job here is written so that a restart from its checkpoint neither loses nor
double-counts input: state lives in the checkpoint (RocksDB state store when configured),
and every sink either appends with the batch id (readers drop replays) or overwrites the
batch's own slot.
"""
