"""Optimizer barriers that isolate expensive expressions from downstream inlining and codegen."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def pushdown_barrier(*columns: Column | str) -> Column:
    """Wrap the given columns in a single-row generator to block predicate pushdown.

    Catalyst pushes a filter through a projection by inlining the projected expressions, which
    would parse the same value several times. It does not inline through a generator.

    A generator over all of a row's columns also starts a new method in the generated code. That
    keeps a long chain of expressions below the JVM's method size limit for JIT compilation.
    """
    return F.inline(F.array(F.struct(*columns)))
