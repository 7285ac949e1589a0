"""Column-level building blocks: every function returns a Spark ``Column`` made of built-in
expressions, so it stays inside whole-stage code generation and works on batch and stream."""
