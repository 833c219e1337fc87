"""DataFrame operators: reports, listings, audits, imports and changes."""
