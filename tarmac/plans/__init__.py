"""Named jobs over a folder of tables, their DuckDB SQL, and command-line jobs."""
