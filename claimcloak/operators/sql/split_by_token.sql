SELECT tin, regexp_full_match(tin, '[0-9]{9}') AS has_token FROM listed
