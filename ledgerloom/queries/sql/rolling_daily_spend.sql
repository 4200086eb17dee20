WITH calendar AS (
    SELECT envelope, unnest(generate_series(min(txn_date), max(txn_date), INTERVAL 1 DAY))::DATE AS txn_date
    FROM raw_expense
    GROUP BY envelope
), daily AS (
    SELECT envelope, txn_date, coalesce(sum(amount), 0)::DECIMAL(22, 2) AS amount
    FROM calendar
    LEFT JOIN raw_expense USING (envelope, txn_date)
    GROUP BY ALL
)
SELECT *,
    (sum(amount) OVER (PARTITION BY envelope ORDER BY txn_date ROWS 6 PRECEDING))::DECIMAL(22, 2) AS amount_7d,
    (sum(amount) OVER (PARTITION BY envelope ORDER BY txn_date ROWS 29 PRECEDING))::DECIMAL(22, 2) AS amount_30d,
    (sum(amount) OVER (PARTITION BY envelope, date_trunc('month', txn_date) ORDER BY txn_date))::DECIMAL(22, 2) AS month_to_date
FROM daily
