"""Reuse built column expressions.

Building an expression tree costs one call into the JVM per function, so the
builders used for every column of every job are memoised on their (hashable)
arguments; a Column is an immutable, unresolved expression and can serve any
number of DataFrames.
"""

from __future__ import annotations

import functools


def reusable(fn):
    cache: dict = {}

    @functools.wraps(fn)
    def wrapper(*args, **kwargs):
        from pyspark import SparkContext

        try:
            # A Column refers to objects of the JVM it was built in.
            key = (id(SparkContext._jvm), args, tuple(sorted(kwargs.items())))
            hash(key)
        except TypeError:
            return fn(*args, **kwargs)
        if any(not isinstance(a, (str, int, float, bool, tuple, type(None))) for a in args) or \
                any(not isinstance(v, (str, int, float, bool, tuple, type(None))) for v in kwargs.values()):
            return fn(*args, **kwargs)
        if key not in cache:
            cache[key] = fn(*args, **kwargs)
        return cache[key]

    return wrapper
