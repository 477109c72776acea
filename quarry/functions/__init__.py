"""Column expressions: every helper takes and returns ``pyspark.sql.Column`` and stays inside the JVM."""
