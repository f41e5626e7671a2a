SELECT tin, vtin FROM token_list WHERE vtin IS NOT NULL ORDER BY tin LIMIT 5
