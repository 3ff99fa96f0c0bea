"""Runnable jobs over an archive root, and the end-to-end pipelines that write results."""
