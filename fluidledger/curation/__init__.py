"""Suggestions for maintainers of the supplier map and the chemical and product lists."""
