SELECT * EXCLUDE (row_id) FROM dropped_conglomerate_complaints
