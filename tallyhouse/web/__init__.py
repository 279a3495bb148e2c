"""Web and app analytics: event tables, funnels, transactions and audiences."""
