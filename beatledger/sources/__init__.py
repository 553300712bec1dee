"""Readers for stored tables, CSV folders, the offence-code file and message topics."""
