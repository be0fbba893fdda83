"""Table schemas, file readers and writers, views and stored tables."""
