"""Statistical models of loans, accounts and postings."""
