"""Column expressions. All except HTML selection use built-in functions that run in the JVM."""
