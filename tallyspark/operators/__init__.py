"""DataFrame operators of the sales job: enrichment, profiles, reports and validation."""
