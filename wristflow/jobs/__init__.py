"""Batch jobs that read from and write to caller-supplied folders, tables and databases."""
