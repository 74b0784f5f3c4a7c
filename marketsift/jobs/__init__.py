"""Idempotent batch jobs that read, validate, transform and write data."""
