"""Column expressions. They run in the JVM, never raise on bad input and ignore the session time zone."""
