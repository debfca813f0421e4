"""Column expressions that use only Spark built-in functions, so they run entirely in the JVM."""
