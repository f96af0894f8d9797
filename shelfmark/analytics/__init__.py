"""Reports on the keyed price table."""
