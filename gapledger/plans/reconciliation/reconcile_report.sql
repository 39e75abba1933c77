WITH {{reconciled}}, {{report}}
SELECT * FROM report
