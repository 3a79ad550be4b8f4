"""Readers and writers: typed table scans, CSV exports and versioned publishing."""
