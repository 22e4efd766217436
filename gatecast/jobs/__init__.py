"""Batch jobs that maintain persisted tables: the published evaluation, feed loads and exports."""
