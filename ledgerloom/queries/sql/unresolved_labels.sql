SELECT kind, dimension, member_name AS label, CASE
    WHEN contains(member_name, ',') THEN 'comma'
    WHEN dimension = 'category' AND NOT regexp_matches(member_name, '^[A-ZА-Я]') THEN 'not_capital'
    WHEN member_name != trim(member_name, ' ') THEN 'padded'
    ELSE 'rare'
END AS reason, count(*) AS row_count, sum(amount)::DECIMAL(22, 2) AS amount
FROM (
    SELECT kind, amount, unnest(['payee', 'category', 'envelope']) AS dimension,
        unnest([payee, first_category, envelope]) AS member_name
    FROM ledger_rows
)
ANTI JOIN rebuilt_members USING (dimension, member_name)
WHERE member_name IS NOT NULL
GROUP BY ALL
