"""Data input and output: declared schemas, files, stored tables and the catalog."""
