"""Structured Streaming jobs: ingest into tables, running aggregates and per-batch outputs.

Sources are streaming DataFrames with the message columns (``topic, partition, offset, ts_ms,
value``), from Kafka (``lathe.sources.messages.kafka_stream``) or from files.  Every query keeps
its progress in a checkpoint folder, so a restart resumes from the consumed position.
"""
