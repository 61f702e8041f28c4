"""Column expressions used by the jobs: text cleanup, rounding, rule-based
classification and display labels. All are built-in Spark expressions, so
they run inside whole-stage code generation."""
