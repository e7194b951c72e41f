"""Operators that prepare a text corpus for training language models.

Each module holds one operator with a general interface; ``queries`` applies them to the
tables of a corpus folder (documents, labels, benchmark, pages).
"""
