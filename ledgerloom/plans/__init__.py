"""Batch jobs. Each reads and writes a ``Warehouse`` and leaves no partial changes on failure."""
