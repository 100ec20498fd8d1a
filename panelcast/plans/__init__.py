"""Jobs: compositions of operators that read the input tables and return results."""
