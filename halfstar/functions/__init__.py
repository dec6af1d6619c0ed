"""Column expressions for numbers, dates, titles and genres. All of them run in the JVM."""
