WITH {{mapping}}, {{feeds}},
supplied AS (SELECT true AS buyer, false AS server, true AS studio),
{{figures}}, {{report}}
SELECT COLUMNS(lambda name: name NOT LIKE '%server%') FROM report
