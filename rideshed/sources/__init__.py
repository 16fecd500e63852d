"""Schemas, readers and writers for study files and tables."""
