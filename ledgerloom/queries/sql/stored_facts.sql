-- The rows of both stored fact tables.
SELECT 'expense' AS kind, * FROM stage_expense UNION ALL SELECT 'income', * FROM stage_income
