"""Persistent tables maintained by jobs: replicas, bookmarks and change history."""
