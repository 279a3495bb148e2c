"""Readers for upstream data sources: tables, files, archives, JSON documents and databases."""
