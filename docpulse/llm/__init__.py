"""Preparing text corpora for language-model training: cleaning, matching, searching, packing.

Each module holds one operator on DataFrames; ``jobs`` applies them to the
tables of a source folder.  Nothing outside this subpackage imports it.
"""
