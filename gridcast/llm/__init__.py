"""Preparation of training text: language, quality, duplicates, private data, packing.

Every operator takes and returns DataFrames. Text work that Spark's own functions
cannot express runs in Arrow batches inside tasks; grouping, joining and
shuffling stay with Spark.
"""
