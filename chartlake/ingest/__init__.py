"""Archive ingestion into raw tables: landing, batch discovery, the batch ledger and conversion."""
