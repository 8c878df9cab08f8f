"""Finance reports: recognised and billed revenue, delivery risk, and their reconciliation."""
