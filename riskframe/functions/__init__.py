"""Column expressions and naming helpers. Nothing in this package triggers a Spark job."""
