"""Column expressions for text, dates, money and CSV parsing. All of them run in the JVM."""
