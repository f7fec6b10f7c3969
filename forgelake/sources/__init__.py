"""Table schemas, readers, and the output directories and catalog entries that jobs write."""
