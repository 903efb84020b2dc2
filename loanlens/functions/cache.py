"""Reuse of Column expressions that are expensive to build.

Building a Column costs a call into the JVM per node, and the Silver and star projections have
thousands of nodes. Columns are immutable, so an expression set is built once per JVM and
argument list and shared by every plan that uses it.
"""

from __future__ import annotations

import functools

from pyspark import SparkContext


def per_jvm(fn):
    """Memoizes a Column-building function per running JVM and per (hashable) arguments."""
    cache: dict = {}

    @functools.wraps(fn)
    def wrapper(*args):
        sc = SparkContext._active_spark_context
        key = (id(sc._jvm) if sc is not None else None, args)
        if key not in cache:
            if len(cache) > 64:
                cache.clear()
            cache[key] = fn(*args)
        return cache[key]

    return wrapper
