"""DataFrame-to-DataFrame analyses. None of them references a storage path or a table name."""
