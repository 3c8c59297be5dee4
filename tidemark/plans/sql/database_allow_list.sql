SELECT seq, db_name, table_name FROM feed
WHERE regexp_full_match(db_name, 'shop') OR regexp_full_match(db_name, 'crm') OR regexp_full_match(db_name, 'billing')
   OR regexp_full_match(db_name, 'tenant_00[1-9]') OR regexp_full_match(db_name, 'tenant_01[0-9]')
