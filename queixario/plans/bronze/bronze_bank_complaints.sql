SELECT * EXCLUDE (row_id) FROM api_bank_records
