SELECT month_start, category,
    row_number() OVER (PARTITION BY month_start, category ORDER BY amount DESC, payee)::INT AS place,
    payee, amount, txn_count
FROM (
    SELECT date_trunc('month', txn_date)::DATE AS month_start, category, payee,
        sum(amount)::DECIMAL(22, 2) AS amount, count(*) AS txn_count
    FROM build_star
    WHERE kind = 'expense' AND payee_id IS NOT NULL AND category_id IS NOT NULL
    GROUP BY ALL
)
QUALIFY place <= 10
