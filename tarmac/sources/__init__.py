"""Landing CSV parsing, the year-partitioned fact table, and the named summary store."""
