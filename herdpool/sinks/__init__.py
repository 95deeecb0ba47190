"""Writers for spreadsheets, HTML pages and shares."""
