"""Structured Streaming jobs. State is stored in warehouse tables, so late data is never dropped."""
