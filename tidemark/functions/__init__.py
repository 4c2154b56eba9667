"""Column-level functions: time parsing, series names, labels and statistics."""
