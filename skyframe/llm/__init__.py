"""Preparation of text corpora for language-model training.

Every operator takes DataFrames and returns DataFrames; the module
``jobs`` applies them to the tables of a corpus folder (``documents``,
``pages``, ``labels``).
"""
