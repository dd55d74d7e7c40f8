"""End-to-end jobs, one function per report or table, each taking (spark, source_dir)."""
