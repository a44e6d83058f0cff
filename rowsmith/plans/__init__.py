"""Reports composed from the operators; each public job takes (spark, data_dir)."""
