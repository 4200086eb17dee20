"""Entry points that expose every job and report as a function of ``(spark, data_dir)`` returning its result.

``data_dir`` is a read-only dataset (see ``ledgerloom.sources.dataset``). Jobs that write use a new scratch
warehouse in the session's shared folder and return the stored output.
"""
