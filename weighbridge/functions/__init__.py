"""Column expressions. All of them are built from native functions and run in the JVM."""
