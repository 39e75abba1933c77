WITH {{mapping}}, {{all_supplied}}, {{hierarchy}}
SELECT group_level, group_key, studio_id, creative_id, server_id FROM slices LEFT JOIN slice_creatives USING (slice)
