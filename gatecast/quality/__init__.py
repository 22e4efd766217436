"""Data quality checks for inputs that would make the evaluation drop, duplicate or distort rows."""
