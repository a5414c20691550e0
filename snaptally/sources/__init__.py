"""Read raw tables from files and databases, and persist them in a store."""
