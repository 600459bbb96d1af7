"""Column expressions for batch and streaming DataFrames, evaluated entirely in the JVM."""
