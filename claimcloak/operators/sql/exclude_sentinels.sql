SELECT * FROM summary WHERE tin <> '000000000'
