"""Queries for each dashboard page. Each function takes a `FilteredView` and returns a DataFrame."""
