SELECT source_file, seq, txn_date,
    string_split(envelope, ' → ')[1] AS from_envelope,
    if(contains(envelope, ' → '), substr(envelope, strpos(envelope, ' → ') + 3), NULL) AS to_envelope,
    description, amount
FROM typed_rows
WHERE kind = 'skip'
