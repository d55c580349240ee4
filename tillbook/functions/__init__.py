"""Column expressions for text, numbers, dates and JSON. All of them run inside the JVM."""
