"""Column expressions composed entirely of built-in functions, so they run in the JVM."""
