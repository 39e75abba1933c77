WITH {{mapping}}
SELECT * FROM mapping
