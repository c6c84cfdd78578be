"""Column expressions: parsing, dates, money and row hashes. All of them run in the JVM."""
