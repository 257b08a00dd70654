"""DataFrame operators: enrichment, temperature aggregates, coverage checks,
dense ordering and chunking, lateness analysis and line quarantine."""
