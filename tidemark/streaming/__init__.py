"""Structured Streaming jobs over the change log and replica samples."""
