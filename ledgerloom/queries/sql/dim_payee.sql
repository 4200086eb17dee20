SELECT member_id AS payee_id, member_name AS payee FROM rebuilt_members WHERE dimension = 'payee'
