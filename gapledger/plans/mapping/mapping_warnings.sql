WITH {{mapping}}, {{conflicts}}
SELECT * FROM conflicts
