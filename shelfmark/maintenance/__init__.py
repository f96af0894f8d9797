"""Maintenance jobs for existing data: corrections, repairs, rollbacks and housekeeping."""
