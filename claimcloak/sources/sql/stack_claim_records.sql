SELECT tin, bene_id, clm_id FROM records
