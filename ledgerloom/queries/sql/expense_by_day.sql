SELECT txn_date, sum(amount)::DECIMAL(22, 2) AS amount FROM raw_expense GROUP BY ALL
