"""Idempotent writers for append-only tables, keyed tables, serving tables and text files."""
