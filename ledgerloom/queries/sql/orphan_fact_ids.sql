SELECT kind, dimension, member_id AS missing_id, count(*) AS fact_rows, sum(amount)::DECIMAL(22, 2) AS amount,
    min(txn_date) AS first_date, max(txn_date) AS last_date
FROM used_ids
ANTI JOIN stored_members USING (dimension, member_id)
GROUP BY ALL
