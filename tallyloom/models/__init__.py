"""Statistical models fitted to the sales, ledger, catalogue and place tables."""
