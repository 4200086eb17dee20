"""Ledger reports. ``ledgers`` contains both expense and income rows; ``expense`` and ``income`` contain one kind each.

Window functions in this package run over daily or monthly aggregates, never raw ledger rows, so window
partition size is bounded by the date range even for heavily skewed accounts.
"""
