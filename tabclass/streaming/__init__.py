"""Structured Streaming versions of the feed, score-log and ARFF jobs.

Each job reads an append-only stream, keeps exactly-once progress in a checkpoint
folder and writes its results so that a stop and restart at any point neither loses nor
double-counts rows.  Sinks are written per micro-batch id, so a replayed batch
overwrites its own output instead of adding to it.
"""
