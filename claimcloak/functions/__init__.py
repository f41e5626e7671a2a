"""Column expressions. All run in the JVM, except for custom token functions."""
