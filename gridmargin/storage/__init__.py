"""Storage for job results, tables and intermediate data. Existing files are never overwritten."""
