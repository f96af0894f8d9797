"""Column expressions for dates, prices and type conversion. All of them run inside the JVM."""
