WITH members AS (
    SELECT *, count(member_name) OVER (PARTITION BY dimension, member_name) AS namesakes,
        (SELECT count(*) FROM used_ids u WHERE u.dimension = m.dimension AND u.member_id = m.member_id) AS fact_rows
    FROM stored_members m
)
SELECT dimension, member_id, reason, member_name, fact_rows
FROM (
    SELECT *, 'id_below_one' AS reason FROM members WHERE member_id < 1
    UNION ALL SELECT *, 'null_name' FROM members WHERE member_name IS NULL
    UNION ALL SELECT *, 'repeated_name' FROM members WHERE namesakes > 1
)
