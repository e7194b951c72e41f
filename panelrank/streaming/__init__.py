"""Structured Streaming jobs that keep stored tables current as extracts arrive.

Each job reads a folder of arriving Parquet files as a stream, keeps its
progress and operator state in a checkpoint folder, and maintains a stored
table that is replaced in place batch by batch.  A job stopped at any point
and started again with the same checkpoint resumes where it stopped, and no
record is applied twice.
"""
