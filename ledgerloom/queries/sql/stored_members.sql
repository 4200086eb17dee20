-- The rows of the three stored dimensions.
SELECT 'payee' AS dimension, payee_id AS member_id, payee AS member_name FROM stage_payee
UNION ALL SELECT 'category', category_id, category FROM stage_category
UNION ALL SELECT 'envelope', envelope_id, envelope FROM stage_envelope
