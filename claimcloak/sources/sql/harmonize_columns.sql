SELECT tin, bene_id, clm_id FROM claim_values
