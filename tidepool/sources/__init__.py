"""Reading tables and staged files: JSON and CSV parsing, the load ledger."""
