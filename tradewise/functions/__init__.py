"""Column-level building blocks shared by the reports (all built-in Spark functions)."""
