"""Readers for raw files and tables, and storage for job outputs."""
