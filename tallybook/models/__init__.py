"""Statistical models fitted to the ledgers and the order history."""
