"""Turn personal-finance statements into ledgers, a star schema and reports with PySpark."""

__version__ = "0.1.0"
