"""Structure detection and profiling for raw sheets: shapes, headers, tables and column profiles."""
