"""Operators that turn crawled text into training data for language models.

Every operator takes and returns Spark DataFrames. Where the work is on whole
texts it runs in Arrow batches inside Spark tasks (``mapInArrow``), in slices
of bounded size; what has to meet across documents (fingerprints, statistics,
counts) is shuffled as small rows, never as text.
"""
