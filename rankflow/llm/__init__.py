"""Operators that prepare text corpora for language-model training.

Nothing else in ``rankflow`` imports this subpackage.  Every operator takes and
returns DataFrames; ``queries`` applies them to a folder of corpus tables.
"""
