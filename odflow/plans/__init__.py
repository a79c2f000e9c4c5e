"""End-to-end report plans and the jobs that run them from stored tables."""
