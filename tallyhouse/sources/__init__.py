"""Data sources and sinks: source schemas, pending input files and relational databases."""
