"""End-to-end jobs over the project's tables. Each public job takes (spark, data_dir)."""
