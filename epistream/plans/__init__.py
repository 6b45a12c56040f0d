"""One function per named query, each taking (spark, tables_dir), plus DuckDB reference SQL for the tests."""
