"""Preparation of text corpora for language-model training.

Each module holds one operator with a general interface; ``jobs`` applies the
operators to a folder of corpus tables.  Nothing else in the library imports
this package.
"""
