"""Preparing text corpora for language-model training: deduplication,
decontamination, quality and language scoring, secret scans, archives and
tokenised output, each as an operator on DataFrames.

Operators take the names of the columns that they read, so a table may carry
any other columns. ``jobs`` has the ready-made runs over a table folder.
"""
