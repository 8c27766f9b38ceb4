"""Statistical models fitted to activities."""
