-- The months to forecast per category, with what was spent in them and the mean of the year before.
SELECT first_category AS category, target AS month_start,
    sum(if(month_start = target, amount, 0)) AS actual_amount,
    sum(if(month_start BETWEEN '2023-04-01' AND '2024-03-01', amount, 0))::DOUBLE / 12 AS baseline
FROM (SELECT *, unnest(['2024-04-01', '2024-05-01', '2024-06-01']::DATE[]) AS target FROM ledger_rows)
WHERE kind = 'expense'
GROUP BY first_category, target
HAVING count(DISTINCT date_trunc('month', txn_date)) FILTER (txn_date < '2024-04-01') >= 12
