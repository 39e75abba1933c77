-- All terms for the unedited mapping and three supplied feeds.
{{mapping}},
{{feeds}},
{{all_supplied}},
{{figures}}
