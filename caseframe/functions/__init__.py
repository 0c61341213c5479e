"""Column expressions shared by the jobs (business rules as Spark built-ins)."""
