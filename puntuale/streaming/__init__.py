"""Structured Streaming jobs that keep the stored results current as input files land.

Every job keeps its progress in a checkpoint folder and writes idempotently
per micro-batch, so a stop and restart (or a replayed batch) gives the same
final tables as one uninterrupted run.
"""
