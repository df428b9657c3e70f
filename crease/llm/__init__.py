"""Operators that prepare text corpora for language-model training.

Each module holds one operator; :mod:`crease.llm.queries` applies them to the
tables of a data folder.  Nothing outside this package depends on it.
"""
