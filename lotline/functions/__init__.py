"""Column expressions that run entirely in the JVM and require no shuffle."""
