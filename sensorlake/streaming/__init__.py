"""Structured Streaming jobs.

Each job reads its topic as a stream with a declared schema.  What depends on all data so
far (first readings, window means, the earliest poll of an observation, silences) is a
streaming aggregate whose state Spark keeps in the checkpoint; every micro-batch publishes
the rows that changed.  Outputs are stored in folders named after the batch's epoch and
overwritten when it runs again, so a restart neither loses nor repeats rows.
"""
