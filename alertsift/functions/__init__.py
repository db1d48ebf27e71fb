"""Row-level expressions, all evaluated inside the JVM.

Most helpers take and return Spark SQL strings for use with ``selectExpr``, ``where`` or ``expr``. A wide projection
then needs one JVM call instead of one per expression node, which matters in jobs that build a plan per micro-batch.
"""
