"""Table reads, CSV and export-feed parsing, exports and catalog tables."""
