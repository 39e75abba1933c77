-- Select list: all columns, with the gaps last and rounded to two decimals.
COLUMNS(lambda name: name NOT LIKE '%_pct'), round_even(COLUMNS('.*_pct') * 100, 0) / 100 + 0
