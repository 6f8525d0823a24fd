"""Readers and writers: input tables, raw exports with declared schemas, and file-count-aware sinks."""
