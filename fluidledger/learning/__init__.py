"""Pattern mining on the disclosures, and models that predict values missing from filings."""
