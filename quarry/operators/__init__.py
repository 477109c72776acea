"""DataFrame-to-DataFrame building blocks; each returns a lazy plan and leaves execution to Spark."""
