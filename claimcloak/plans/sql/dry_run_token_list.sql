(SELECT 'rows' AS preview, * FROM token_list ORDER BY tin LIMIT 10)
UNION ALL
(SELECT 'examples', * FROM token_list WHERE vtin IS NOT NULL ORDER BY tin LIMIT 5)
