SELECT member_id AS envelope_id, member_name AS envelope FROM rebuilt_members WHERE dimension = 'envelope'
