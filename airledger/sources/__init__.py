"""I/O layer for files, directories, stored tables and the catalog."""
