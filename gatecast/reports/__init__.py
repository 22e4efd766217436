"""Reports on forecast accuracy, providers, outages and production."""
