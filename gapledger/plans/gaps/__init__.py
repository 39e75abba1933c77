"""Jobs that monitor and diagnose gaps between feeds."""
