"""Structured Streaming jobs over the event topic.

Every job checkpoints its offsets and state, and writes each micro-batch with a
``foreachBatch`` writer that replaces whatever the same batch wrote before, so
a restart, or a batch run again after a failure, never loses or repeats rows.
"""
