"""Typed readers and writers: archive tables, landed payloads, folders, CSV, JDBC, object stores."""
