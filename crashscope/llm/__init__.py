"""Preparing text corpora for language-model training: filters, deduplication, extraction, mixing.

Each module holds one operator over Spark DataFrames and can be used alone; :mod:`.queries` applies
the operators to stored tables with their production settings. Nothing else in the library needs
this subpackage.
"""
