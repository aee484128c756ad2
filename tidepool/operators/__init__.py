"""DataFrame-to-DataFrame jobs. Column names and thresholds are arguments."""
