SELECT table_name, column_name, tin, bene_id, clm_id FROM records
