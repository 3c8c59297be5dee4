SELECT seq, db_name, table_name, type, es FROM captured WHERE es >= 1772425320000
