"""Contact enrichment from third-party profiles."""
