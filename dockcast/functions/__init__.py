"""Column expressions. All use only built-in Spark functions and work in any session time zone."""
