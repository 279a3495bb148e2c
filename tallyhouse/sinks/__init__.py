"""Warehouse tables and their write operations."""
