SELECT make_timestamp(epoch_us(requested_at))::DATE AS load_date, kind,
    count(*) AS row_count,
    count(DISTINCT load_id) AS request_count,
    count(*) FILTER (is_bad) AS bad_rows,
    sum(if(is_bad, 0, amount))::DECIMAL(22, 2) AS amount
FROM queued_rows
WHERE source_file IS NOT NULL
GROUP BY ALL
