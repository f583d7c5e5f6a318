"""End-to-end jobs. Each public job takes ``(spark, source_dir)`` — the folder
holding the raw tables — and returns a DataFrame; jobs that produce a table
also accept ``output_dir`` and write there."""
