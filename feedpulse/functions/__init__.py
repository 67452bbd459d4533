"""Column expressions that use only Spark built-ins, so all evaluation stays in the JVM."""
