"""Column expressions composed of Spark built-in functions, which run entirely in the JVM."""
