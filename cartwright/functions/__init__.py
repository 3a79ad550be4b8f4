"""Column-level rules. Each takes Columns and returns a Column, so it serves batch and
streaming plans alike and stays inside whole-stage code generation."""
