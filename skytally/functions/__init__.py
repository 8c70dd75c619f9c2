"""Expressions shared by batch and streaming jobs. All of them run inside the JVM.

They take column names or Spark SQL expressions and are composed as SQL strings. Each ``Column``
operator is a call into the JVM, and streaming jobs rebuild their plans for every micro-batch, so
passing a large expression as a single string is much cheaper.
"""
