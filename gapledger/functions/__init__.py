"""Column expressions. All use native Spark SQL and support code generation."""
