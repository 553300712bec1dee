"""Structured Streaming jobs. Each resumes from its checkpoint without data loss or double counting."""
