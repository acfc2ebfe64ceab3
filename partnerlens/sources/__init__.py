"""Table loading (declared schemas, key checks) and report sinks."""
