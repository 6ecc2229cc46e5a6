"""Jobs of (spark, data_dir) that read the rating tables and return result tables."""
