"""Ingestion of landed files and table storage."""
