"""Column expressions: text rules, wire encodings and time helpers. All run JVM-side."""
