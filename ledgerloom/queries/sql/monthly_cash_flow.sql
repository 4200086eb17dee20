WITH calendar AS (
    SELECT unnest(generate_series(min(month_start), max(month_start), INTERVAL 1 MONTH))::DATE AS month_start FROM ledger_rows
), monthly AS (
    SELECT month_start,
        sum(if(kind = 'income', amount, 0))::DECIMAL(22, 2) AS income,
        sum(if(kind = 'expense', amount, 0))::DECIMAL(22, 2) AS expense
    FROM calendar
    LEFT JOIN ledger_rows USING (month_start)
    GROUP BY ALL
)
SELECT *, (income - expense)::DECIMAL(22, 2) AS net,
    (sum(income - expense) OVER (ORDER BY month_start))::DECIMAL(22, 2) AS cumulative_net,
    if(income > 0, (income - expense)::DOUBLE / income::DOUBLE, NULL) AS savings_rate
FROM monthly
