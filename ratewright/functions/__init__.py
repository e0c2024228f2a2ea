"""Column expressions: dates, exact amounts and recodes.

They are built as Spark SQL strings. The exhibits need hundreds of expressions, and a string takes
one Python-to-JVM call, whereas the same expression tree built from `Column` objects takes dozens.
"""
