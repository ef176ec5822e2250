"""Readers and writers for files, archives, the catalog, SQL databases, topics and models."""
