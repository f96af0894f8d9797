"""Statistical models fitted to the keyed price table."""
