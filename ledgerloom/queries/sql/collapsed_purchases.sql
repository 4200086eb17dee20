WITH counted AS (
    SELECT load_id, kind, txn_date, category, envelope, amount, count(*) AS purchases
    FROM (SELECT DISTINCT load_id, kind, txn_date, category, envelope, amount, payee, description FROM sound_rows)
    GROUP BY ALL
)
SELECT load_id, kind, txn_date, category, envelope, amount, source_file, purchases,
    payee AS kept_payee, description AS kept_description, (amount * (purchases - 1))::DECIMAL(22, 2) AS lost_amount
FROM counted
JOIN dedupe_load_rows USING (load_id, kind, txn_date, category, envelope, amount)
WHERE purchases > 1
