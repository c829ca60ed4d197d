"""Column expressions (Column -> Column) shared by the jobs; all run on the JVM."""
