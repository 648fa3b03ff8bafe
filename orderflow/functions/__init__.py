"""Column expressions: every function returns a ``Column`` evaluated by Spark."""
