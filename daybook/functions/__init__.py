"""Column expressions: text, URL, timestamp, profile, day and reply-decoding rules.

Every function takes and returns ``pyspark.sql.Column`` objects built from Spark built-ins, so they
run inside whole-stage code generation (or as interpreted higher-order functions) on the JVM.
"""
