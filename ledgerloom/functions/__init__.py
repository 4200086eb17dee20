"""Column expressions for statement text, amounts, dates and labels. None of them uses a Python UDF."""
