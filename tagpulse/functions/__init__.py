"""Column expressions shared by batch and streaming jobs (all built-in, JVM-side)."""
