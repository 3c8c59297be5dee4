SELECT seq, db_name, table_name FROM feed
WHERE regexp_full_match(db_name || '.' || table_name, 'shop.orders')
   OR regexp_full_match(db_name || '.' || table_name, 'crm.customers')
   OR regexp_full_match(db_name || '.' || table_name, 'tenant_0[0-9]+\.sessions')
