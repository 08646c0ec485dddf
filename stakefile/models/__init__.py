"""Models trained on warehouse data. Results are independent of partitioning and row order."""
