"""Batch jobs that write data: load, backfill, archive, merge and refresh."""
