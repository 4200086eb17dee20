WITH raw AS (
    SELECT kind, txn_date, amount, amount AS raw_value, row_number() OVER (PARTITION BY kind, txn_date, amount) AS copy_no
    FROM ledger_rows
), stage AS (
    SELECT kind, txn_date, amount, amount AS stage_value, row_number() OVER (PARTITION BY kind, txn_date, amount) AS copy_no
    FROM stored_facts
)
SELECT kind, date_trunc('month', txn_date)::DATE AS month_start,
    count(raw_value) AS raw_rows,
    count(stage_value) AS stage_rows,
    coalesce(sum(raw_value), 0)::DECIMAL(22, 2) AS raw_amount,
    coalesce(sum(stage_value), 0)::DECIMAL(22, 2) AS stage_amount,
    count(*) - stage_rows AS raw_only,
    count(*) - raw_rows AS stage_only,
    raw_only = 0 AND stage_only = 0 AS in_step
FROM raw
FULL JOIN stage USING (kind, txn_date, amount, copy_no)
GROUP BY kind, month_start
