"""Data quality checks, profiling and reconciliation for all layers, from pending files to marts."""
