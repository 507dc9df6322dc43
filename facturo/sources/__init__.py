"""Table scans, CSV exchange files, saved CRM pages and report destinations."""
