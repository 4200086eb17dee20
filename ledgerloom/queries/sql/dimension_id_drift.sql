WITH stored AS (
    SELECT dimension, member_name, min(member_id) AS old_id, count(kind) AS uses
    FROM stored_members
    LEFT JOIN used_ids USING (dimension, member_id)
    WHERE member_name IS NOT NULL
    GROUP BY ALL
)
SELECT dimension, member_name, old_id, member_id AS new_id, CASE
    WHEN old_id IS NULL THEN 'added'
    WHEN member_id IS NULL THEN 'dropped'
    WHEN old_id = member_id THEN 'same'
    ELSE 'renumbered'
END AS status, coalesce(uses, 0) AS fact_rows
FROM stored
FULL JOIN rebuilt_members USING (dimension, member_name)
