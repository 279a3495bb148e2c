"""Real estate pipelines: portal listings, land registry records and market analytics."""
