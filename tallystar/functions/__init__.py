"""Column expressions shared by the operators. All use Spark built-ins, so they benefit from code generation."""
