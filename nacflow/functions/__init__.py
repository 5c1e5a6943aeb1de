"""Column expressions shared by the reports and jobs (all JVM-side built-ins)."""
