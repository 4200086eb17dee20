SELECT year(txn_date)::INT AS txn_year, month(txn_date)::INT AS txn_month, sum(amount)::DECIMAL(22, 2) AS amount
FROM raw_expense
GROUP BY ALL
