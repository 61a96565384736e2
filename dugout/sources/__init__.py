"""Table scans, landed documents, keyed stores and the model table."""
