"""Column expressions for numbers, dates and text. All of them run inside the JVM."""
