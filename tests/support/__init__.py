"""Test helpers for building small input tables and comparing results."""
