"""Column expressions. All run natively in the JVM and none raises on malformed input."""
