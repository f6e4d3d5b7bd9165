"""Reports over the whole data set: market totals, water use, audits and estimates."""
