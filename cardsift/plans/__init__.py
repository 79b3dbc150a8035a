"""Built-in queries that take a session and data directory (see ``tables``) and return DataFrames."""
