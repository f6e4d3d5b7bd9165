"""DataFrame transformations that turn raw disclosures into enriched rows."""
