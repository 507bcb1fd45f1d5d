"""Jobs that compose operators over a folder of tables: per-query jobs, ETL, publishing and training."""
