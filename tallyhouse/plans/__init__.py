"""Warehouse batch jobs for ingestion, transformation, reporting and incremental updates."""
