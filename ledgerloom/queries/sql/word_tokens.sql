-- Every word with its line and the form in which it is matched.
SELECT *,
    round_even(top, 0)::BIGINT AS line_key,
    translate(lower(regexp_replace(text, '^[\t-\r \x{85}\p{Z}]+|[\t-\r \x{85}\p{Z}]+$', '', 'g')), 'ĸё', 'ке') AS token
FROM statement_words
