"""Data sources and sinks: input tables, stored results, databases and working folders."""
