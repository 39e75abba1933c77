COLUMNS('^(?:buyer|server|studio)_.*(?:requested|shown|clicks|wins|impressions|loaded|rendered)$')
