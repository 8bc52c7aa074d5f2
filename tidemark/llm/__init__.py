"""Operators that prepare a text corpus for language-model training.

Each module holds one operator over DataFrames: language identification,
near and exact de-duplication, boilerplate-line removal, benchmark
decontamination, secret scanning, source mixing, sharding, web archives and
token files.  :mod:`tidemark.llm.jobs` applies them to the tables of a data
folder.
"""
