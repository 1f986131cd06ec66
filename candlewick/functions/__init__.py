"""Column helpers shared by batch and streaming jobs (JVM-side expressions only)."""
