"""Structured Streaming jobs: tick ingest, rollups kept current, quote upserts.

Each job reads Parquet files arriving in an inbox folder, keeps its progress
in a checkpoint, and is safe to stop and restart: file sinks commit through
their metadata log, and ``foreachBatch`` upserts are idempotent, so a batch
replayed after a failure leaves the same store.
"""
