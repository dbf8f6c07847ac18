"""Storage-agnostic DataFrame transformations.

Operators that reuse an intermediate result materialize it in scratch space, so they trigger Spark jobs eagerly.
"""
