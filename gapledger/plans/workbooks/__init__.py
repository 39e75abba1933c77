"""Jobs that process uploaded workbooks."""
