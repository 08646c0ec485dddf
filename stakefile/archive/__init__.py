"""List, parse, repair and repackage the archived files from previous filings."""
