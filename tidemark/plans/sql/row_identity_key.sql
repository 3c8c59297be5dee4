SELECT seq, db_name, table_name, key FROM feed
