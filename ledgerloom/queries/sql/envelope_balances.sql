SELECT *, (sum(inflow - outflow) OVER (PARTITION BY envelope ORDER BY txn_date))::DECIMAL(22, 2) AS balance
FROM (
    SELECT envelope, txn_date,
        sum(if(kind = 'income', amount, 0))::DECIMAL(22, 2) AS inflow,
        sum(if(kind = 'expense', amount, 0))::DECIMAL(22, 2) AS outflow
    FROM ledger_rows
    GROUP BY ALL
)
