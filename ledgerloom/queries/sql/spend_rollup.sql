SELECT
    CASE grouping(in_year, in_month) WHEN 0 THEN in_month WHEN 1 THEN in_year ELSE 'all' END AS period,
    if(grouping(member) = 1, '(all)', member) AS category,
    sum(amount)::DECIMAL(22, 2) AS amount, count(*) AS txn_count, count(DISTINCT payee_id) AS payee_count
FROM (
    SELECT strftime(txn_date, '%Y') AS in_year, strftime(txn_date, '%Y-%m') AS in_month,
        coalesce(category, '(none)') AS member, amount, payee_id
    FROM build_star
    WHERE kind = 'expense'
)
GROUP BY ROLLUP (in_year, in_month), ROLLUP (member)
HAVING count(*) > 0
