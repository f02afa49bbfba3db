"""Multi-stage batch jobs that maintain stored tables."""
