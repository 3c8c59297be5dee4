SELECT seq, db_name, table_name, es, ts FROM feed
