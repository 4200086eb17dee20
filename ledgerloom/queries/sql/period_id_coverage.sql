-- Each mart period's total over rebuilt facts, and how many of them have each id.
SELECT mart, period_start, sum(amount) AS amount, count(*) AS txn_count,
    count(payee_id) AS with_payee, count(category_id) AS with_category, count(envelope_id) AS with_envelope
FROM (
    SELECT *, 'expense_by_day' AS mart, txn_date AS period_start FROM build_star WHERE kind = 'expense'
    UNION ALL SELECT *, kind || '_by_month', date_trunc('month', txn_date)::DATE FROM build_star
)
GROUP BY ALL
