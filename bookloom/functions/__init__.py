"""Column expressions for text cleaning, parsing, dates and deterministic random values. All run in the JVM."""
