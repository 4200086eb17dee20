-- The rows of all sections with their dates and amounts read.
SELECT *,
    if(regexp_full_match(date_text, '[0-9]{2}\.[0-9]{2}\.[0-9]{4}') AND date_text NOT LIKE '%.0000',
        try_strptime(date_text, '%d.%m.%Y')::DATE, NULL) AS txn_date,
    list_filter(
        string_split(replace(regexp_replace(amount_text, '[^0-9,.₽]', '', 'g'), ',', '.'), '₽'),
        lambda part: regexp_matches(part, '[0-9]') AND len(string_split(part, '.')) <= 2
    )[1] AS number,
    TRY_CAST(number AS DECIMAL(12, 2)) AS amount
FROM row_texts
