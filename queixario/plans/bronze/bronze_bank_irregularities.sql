SELECT * EXCLUDE (row_id) FROM dropped_bank_irregularities
