"""Shop orders: two message feeds, backfills from legacy systems, and the order and item fact tables."""
