"""Storage backends for job output: scratch space, Parquet tables and relational databases."""
