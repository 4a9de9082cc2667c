SELECT * EXCLUDE (periodicidade, row_id) FROM api_consortium_records
