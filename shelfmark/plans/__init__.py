"""Warehouse load plans: append, backfill, catch-up and lenient load with quarantine."""
