"""Read-only audits of the feed, the warehouse and the consistency between them."""
