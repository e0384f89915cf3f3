"""Term-frequency bands of large text collections, and analysis of the job's run logs, on Spark."""
