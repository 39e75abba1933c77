WITH {{edited_mapping}}, {{conflicts}}
SELECT * FROM conflicts
