"""Idempotent writers whose output stays correct when a job is interrupted, retried or rerun."""
