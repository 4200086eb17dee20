WITH RECURSIVE named AS (
    SELECT DISTINCT *
    FROM (SELECT envelope, trim(unnest(string_split(envelope, ' → ')), ' ') AS account FROM ledger_rows)
    WHERE account != ''
), links AS (
    SELECT DISTINCT a.account AS here, b.account AS there FROM named a JOIN named b USING (envelope)
), reach(account, relative) AS (
    SELECT account, account FROM named
    UNION
    SELECT account, there FROM reach JOIN links ON here = relative
)
SELECT account, min(relative) AS group_name, count(*) AS group_size FROM reach GROUP BY account
