"""Product data: catalog feeds, the wholesale catalog, dimensions and price history."""
