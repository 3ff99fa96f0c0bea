"""DataFrame-to-DataFrame operators over the archive tables."""
