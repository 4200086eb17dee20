-- Forms are one edit apart if dropping a character from one gives the other, or dropping the same place
-- from both makes them equal.
WITH RECURSIVE payees AS (
    SELECT payee, count(*) AS row_count, regexp_replace(translate(lower(payee), 'ёĸ', 'ек'), '[^a-zа-я0-9]', '', 'g') AS form
    FROM ledger_rows
    WHERE payee IS NOT NULL
    GROUP BY payee
), long_forms AS (
    SELECT DISTINCT form FROM payees WHERE length(form) >= 8
), shortened AS (
    SELECT form, place, substr(form, 1, place - 1) || substr(form, place + 1) AS rest
    FROM (SELECT form, unnest(generate_series(1, length(form))) AS place FROM long_forms)
), links(here, there) AS (
    SELECT a.form, b.form FROM shortened a JOIN shortened b USING (place, rest)
    UNION SELECT s.form, rest FROM shortened s JOIN long_forms l ON l.form = rest
    UNION SELECT rest, s.form FROM shortened s JOIN long_forms l ON l.form = rest
), reach(form, relative) AS (
    SELECT form, form FROM payees
    UNION
    SELECT form, there FROM reach JOIN links ON here = relative
)
SELECT p.payee, p.row_count, first(other.payee ORDER BY other.row_count DESC, other.payee) AS canonical_payee, count(*) AS group_size
FROM payees p
JOIN reach USING (form)
JOIN payees other ON other.form = relative AND (relative != '' OR other.payee = p.payee)
GROUP BY p.payee, p.row_count
