"""Batch jobs that read inputs and publish reports or tables to an output directory."""
