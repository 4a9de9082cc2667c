SELECT * EXCLUDE (response_id, row_id) FROM api_ombudsman_records
