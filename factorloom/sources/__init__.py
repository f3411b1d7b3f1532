"""Data I/O: schemas, input directories, persisted tables and scratch storage."""
