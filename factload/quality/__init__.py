"""Data quality checks for planning new loads and auditing existing ones."""
