SELECT member_id AS category_id, member_name AS category FROM rebuilt_members WHERE dimension = 'category'
