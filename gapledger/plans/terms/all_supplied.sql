supplied AS (SELECT true AS buyer, true AS server, true AS studio)
