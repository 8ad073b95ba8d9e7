"""Column expressions. All are built-ins, never raise on bad values and ignore the session time zone."""
