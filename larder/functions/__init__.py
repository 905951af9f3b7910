"""Column expressions that use only built-in Spark functions and run in the JVM.

Building an expression takes several JVM calls per node, which a streaming job would repeat for every micro-batch.
Columns are immutable, so large expressions are built once and cached.
"""
