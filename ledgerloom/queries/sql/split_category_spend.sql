WITH listed AS (
    SELECT row_id, month_start, amount, trim(unnest(names), ' ') AS name, generate_subscripts(names, 1) AS place
    FROM (SELECT *, row_number() OVER () AS row_id, string_split(category, ', ') AS names FROM ledger_rows WHERE kind = 'expense')
), pieces AS (
    SELECT row_id, month_start, amount, name, min(place) AS place
    FROM listed
    GROUP BY row_id, month_start, amount, name
    QUALIFY name != '' OR count(*) OVER (PARTITION BY row_id) = 1
), shared AS (
    SELECT *, (amount * 100)::BIGINT AS kopecks, count(*) OVER payment AS shares, place = min(place) OVER payment AS is_first
    FROM pieces
    WINDOW payment AS (PARTITION BY row_id)
)
SELECT month_start, name AS category,
    (sum(if(is_first, kopecks - (shares - 1) * (kopecks // shares), kopecks // shares))::DECIMAL(30, 0) * 0.01)::DECIMAL(22, 2) AS amount,
    count(*) AS txn_count, count(*) FILTER (shares > 1) AS shared_count
FROM shared
GROUP BY ALL
