"""Column expressions for row-level logic shared across jobs. All of them run in the JVM."""
