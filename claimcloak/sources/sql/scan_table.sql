SELECT tax_num, bene_id, clm_id FROM carrier_lines
