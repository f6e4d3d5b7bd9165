"""The star schema: one fact table of ingredients and four dimensions."""
