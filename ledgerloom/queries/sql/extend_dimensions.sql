SELECT *, false AS is_new FROM stored_members
UNION ALL
SELECT dimension,
    row_number() OVER (PARTITION BY dimension ORDER BY member_name)
        + (SELECT coalesce(max(member_id), 0) FROM stored_members s WHERE s.dimension = r.dimension AND s.member_id > 0),
    member_name, true
FROM rebuilt_members r
ANTI JOIN stored_members USING (dimension, member_name)
