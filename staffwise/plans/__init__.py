"""Jobs: each reads the stored tables from a folder and returns one result DataFrame."""
