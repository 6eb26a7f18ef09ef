"""Feed readers: landed tables and raw CSV drops."""
