"""Structured Streaming jobs that keep a warehouse up to date. Late-arriving rows are never dropped.

Each job returns its running query. By default the query stops after processing all available input;
pass a trigger interval as ``every`` to keep it running.
"""
