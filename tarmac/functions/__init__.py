"""Built-in column expressions: flags, bands, labels, rates, scores and formatting."""
