"""Incremental maintenance of the stored star schema. All operations are idempotent."""
