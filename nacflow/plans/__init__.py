"""Reports and jobs, one module per subject area.

Each module holds DataFrame-in/DataFrame-out transforms plus a job function
per registered query that takes ``(spark, root)``, loads the landed tables
below ``root`` and returns the result DataFrame.  Where SQL states a result
exactly, an expected-result query in DuckDB dialect sits beside the job as a
``*_SQL`` constant; the tests compare both.
"""
