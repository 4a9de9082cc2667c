SELECT * EXCLUDE (row_id) FROM dropped_irregularity_catalog
