"""Readers for the archive, the change log and control tables, and versioned sinks."""
