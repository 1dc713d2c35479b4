"""Batch jobs that write tables: backfills, repairs and redeliveries. All are safe to rerun."""
