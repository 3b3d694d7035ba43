"""Dashboard reports over the Silver and Gold tables."""
