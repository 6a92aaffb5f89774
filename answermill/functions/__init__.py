"""Column expressions for object keys, strict JSON and model replies."""
