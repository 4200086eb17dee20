SELECT load_id, kind, r.source_file,
    count(seq) AS rows_read,
    count(*) FILTER (is_bad) AS bad_rows,
    bad_rows = 0 AS accepted,
    if(accepted, count(DISTINCT (txn_date, category, envelope, amount)) FILTER (seq IS NOT NULL), 0) AS rows_sent
FROM (SELECT *, unnest(['expense', 'income']) AS kind FROM load_requests) r
LEFT JOIN queued_rows USING (load_id, kind)
GROUP BY load_id, kind, r.source_file
