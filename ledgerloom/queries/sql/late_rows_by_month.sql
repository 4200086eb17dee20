SELECT kind, month_start, count(*) AS row_count, sum(amount)::DECIMAL(22, 2) AS amount,
    count(*) FILTER (is_late) AS late_rows, sum(if(is_late, amount, 0))::DECIMAL(22, 2) AS late_amount,
    max(loaded_utc::DATE - txn_date)::INT AS max_lag_days
FROM (
    SELECT *, make_timestamp(epoch_us(loaded_at)) AS loaded_utc,
        loaded_utc >= month_start + INTERVAL 1 MONTH + INTERVAL 7 DAY AS is_late
    FROM ledger_rows
)
GROUP BY kind, month_start
