"""Reconstruct statement tables from word positions.

Words are shuffled once, by page, and all page-local logic runs within those partitions. Only table
sections and row numbers depend on earlier pages, so no single task has to process a whole long statement.
"""
