"""Checks that detect format and data drift in the source before ingestion."""
