"""Table schemas, typed readers and job output storage."""
