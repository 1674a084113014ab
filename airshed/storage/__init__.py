"""Storage for job output: tables, raw files, scratch folders and catalog entries."""
