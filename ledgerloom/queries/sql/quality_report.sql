WITH months AS (
    SELECT kind || '_by_month' AS model, year(txn_date) AS txn_year, month(txn_date) AS txn_month, sum(amount) AS amount
    FROM stored_facts
    GROUP BY ALL
), days AS (
    SELECT 'expense_by_day' AS model, txn_date, sum(amount) AS amount FROM stage_expense GROUP BY txn_date
), amounts AS (
    SELECT 'stage_' || kind AS model, txn_date, amount, true AS present FROM stored_facts
    UNION ALL BY NAME SELECT *, true AS present FROM days
    UNION ALL BY NAME SELECT *, true AS present FROM months
), amount_failures AS (
    SELECT model,
        count(present) - count(amount) AS null_amounts,
        count(*) FILTER (amount <= 0) AS low_amounts,
        count(present) - count(txn_date) AS null_dates,
        count(present) - count(txn_year) AS null_years,
        count(present) - count(txn_month) AS null_months,
        count(*) FILTER (txn_month NOT BETWEEN 1 AND 12) AS odd_months,
        count(DISTINCT (txn_date, txn_year, txn_month)) FILTER (copies > 1) AS repeated_periods
    FROM (SELECT unnest(['stage_expense', 'stage_income', 'expense_by_day', 'expense_by_month', 'income_by_month']) AS model)
    LEFT JOIN (SELECT *, count(*) OVER (PARTITION BY model, txn_date, txn_year, txn_month) AS copies FROM amounts) USING (model)
    GROUP BY model
), dimensions AS (
    SELECT unnest(['payee', 'category', 'envelope']) AS dimension
), member_failures AS (
    SELECT dimension,
        count(DISTINCT member_id) FILTER (same_id > 1) AS repeated_ids,
        count(same_id) - count(member_id) AS null_ids,
        count(*) FILTER (member_id < 1) AS low_ids,
        count(DISTINCT member_name) FILTER (same_name > 1) AS repeated_names,
        count(same_id) - count(member_name) AS null_names
    FROM dimensions
    LEFT JOIN (
        SELECT *, count(*) OVER (PARTITION BY dimension, member_id) AS same_id,
            count(*) OVER (PARTITION BY dimension, member_name) AS same_name
        FROM stored_members
    ) USING (dimension)
    GROUP BY dimension
), results(model, check_name, column_name, failures) AS (
    SELECT 'stage_' || dimension, 'unique', dimension || '_id', repeated_ids FROM member_failures
    UNION ALL SELECT 'stage_' || dimension, 'not_null', dimension || '_id', null_ids FROM member_failures
    UNION ALL SELECT 'stage_' || dimension, 'between', dimension || '_id', low_ids FROM member_failures
    UNION ALL SELECT 'stage_' || dimension, 'unique', dimension, repeated_names FROM member_failures
    UNION ALL SELECT 'stage_' || dimension, 'not_null', dimension, null_names FROM member_failures
    UNION ALL SELECT model, 'not_null', 'amount', null_amounts FROM amount_failures
    UNION ALL SELECT model, unnest(['between', 'expression']), 'amount', low_amounts FROM amount_failures
    UNION ALL SELECT model, 'not_null', 'txn_date', null_dates FROM amount_failures WHERE model NOT LIKE '%month'
    UNION ALL SELECT model, 'unique', 'txn_date', repeated_periods FROM amount_failures WHERE model LIKE '%day'
    UNION ALL SELECT model, 'not_null', 'txn_year', null_years FROM amount_failures WHERE model LIKE '%month'
    UNION ALL SELECT model, 'not_null', 'txn_month', null_months FROM amount_failures WHERE model LIKE '%month'
    UNION ALL SELECT model, 'between', 'txn_month', odd_months FROM amount_failures WHERE model LIKE '%month'
    UNION ALL
    SELECT model, 'unique_combination', 'txn_year,txn_month', repeated_periods FROM amount_failures WHERE model LIKE '%month'
    UNION ALL
    SELECT 'stage_' || kind, 'relationship', dimension || '_id', coalesce(sum(fact_rows), 0)::BIGINT
    FROM (SELECT dimension, unnest(['expense', 'income']) AS kind FROM dimensions)
    LEFT JOIN orphan_fact_ids USING (kind, dimension)
    GROUP BY kind, dimension
)
SELECT *, failures = 0 AS passed FROM results
