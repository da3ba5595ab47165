"""Structured Streaming versions of the loads and running audits.

Flight records (or amendments) arrive as Parquet files in a landing
folder.  Every job keeps its progress in a checkpoint folder and writes
each micro-batch's output to its own folder, replaced whole if the batch
runs again, so a restart neither loses nor repeats a batch.  The current
table is the merge of all batch outputs: latest record per key, or latest
aggregate per key for stateful aggregations.
"""
