"""Prepare, monitor and analyse chemical disclosures of well fracturing jobs on Spark."""

__version__ = "0.2.0"
