SELECT txn_date, payee_id, category_id, envelope_id, amount FROM build_star WHERE kind = 'expense'
