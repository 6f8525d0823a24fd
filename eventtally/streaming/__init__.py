"""Structured Streaming jobs: landing files in, continuously updated tables out.

Every job keeps its progress in a checkpoint folder, so a restart after a stop continues where the last
committed micro-batch ended, neither losing nor double-counting rows.
"""
