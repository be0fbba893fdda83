"""DataFrame-to-DataFrame building blocks; all lazy and distributed."""
