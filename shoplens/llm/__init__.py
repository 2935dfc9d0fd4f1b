"""Operators that prepare a text corpus for training language models.

Each module holds one operator over plain DataFrames; :mod:`shoplens.llm.jobs` runs them over
the tables of a corpus folder.
"""
