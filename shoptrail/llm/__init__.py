"""Preparation of text corpora for training: cleaning, near-duplicate and leak
search, scans for secrets, personal data and licences, chat rendering,
tokenisation and packing.

Every operator takes and returns DataFrames; :mod:`shoptrail.llm.queries` runs
them on a folder of tables. Nothing else in the library imports this package.
"""
