"""Rules for inserting, updating and deleting statement rows in the expense and income ledgers."""
