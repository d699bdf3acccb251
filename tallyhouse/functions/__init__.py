"""Column-level expression builders.

They take and return Spark SQL expression strings, so DataFrame code, catalog views and SQL functions can share one
definition. All of them compile to built-in expressions; none uses a Python UDF.
"""
