WITH {{reconciled}}
SELECT * EXCLUDE (slice, buyer_block, server_block, studio_block) FROM slice_days
