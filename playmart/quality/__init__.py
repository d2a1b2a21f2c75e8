"""Data quality: schema and result validation, key audits and load reconciliation."""
