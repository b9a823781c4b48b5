"""Data quality checks for defects, duplicates, gaps and instrument faults in archived readings."""
