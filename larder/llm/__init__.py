"""Operators that prepare text corpora for language-model training.

Every module holds one operator over a table of documents (or conversations)
and a function of ``(spark, data_dir)`` that applies it to the whole table with
production parameters.
"""
