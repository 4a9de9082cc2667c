SELECT * EXCLUDE (row_id) FROM dropped_consortium_irregularities
