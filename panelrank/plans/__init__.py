"""Jobs over the survey extracts: panel assembly, questions, checks and reports.

Every job has two forms: a transformation of DataFrames, and a runner taking
``(spark, base)`` where ``base`` is the folder holding the extracts as Parquet.
"""
