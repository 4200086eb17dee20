"""The star schema: dimensions and facts derived from the ledgers, plus marts and data quality checks."""
