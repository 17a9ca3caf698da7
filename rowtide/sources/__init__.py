"""Readers and writers for change logs, topics, databases and the catalog."""
