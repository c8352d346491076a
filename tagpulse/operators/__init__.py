"""Table operators built from DataFrame primitives."""
