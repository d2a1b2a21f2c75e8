"""Star schema table definitions, storage layouts and publishing jobs."""
