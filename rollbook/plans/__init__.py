"""Jobs: each reads the stored tables from a folder, runs operators and returns a DataFrame."""
