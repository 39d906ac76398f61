"""Star-schema loads and one job per named query."""
