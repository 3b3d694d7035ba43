"""Warehouse layers and the jobs that load, rebuild, merge and publish them."""
