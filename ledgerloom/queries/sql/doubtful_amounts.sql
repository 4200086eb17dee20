SELECT *
FROM (
    SELECT source_file, seq, kind, amount_text, amount,
        contains(amount_text, '-') OR contains(amount_text, '−') AS has_sign,
        contains(amount_text, '$') OR contains(amount_text, '€') AS has_foreign,
        len(list_filter(string_split(amount_text, '₽'), lambda part: regexp_matches(part, '[0-9]'))) > 1 AS has_several,
        length(split_part(number, '.', 2)) > 2 AS was_rounded
    FROM typed_rows
    WHERE kind != 'skip' AND amount IS NOT NULL
)
WHERE has_sign OR has_foreign OR has_several OR was_rounded
