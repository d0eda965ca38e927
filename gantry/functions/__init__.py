"""Column expressions shared by the operators: text rules, quality rules,
rendering, decoding and type mappings.  All are built-in Spark expressions,
so they stay inside whole-stage code generation."""
