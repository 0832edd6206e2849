"""Column-level helpers: JVM expressions only, so they stay inside whole-stage codegen."""
