"""Guarded statistics that never throw, never divide by zero and never emit NaN."""

from __future__ import annotations

from pyspark.sql import Column, functions as F


def pearson(y: Column, x: Column, w=None) -> Column:
    """Pearson correlation over rows where both are present.

    NULL when fewer than two such rows exist or either side is constant; the
    co-moments come from Spark's numerically stable ``regr_*`` aggregates. Pass a
    window spec ``w`` to evaluate it over a frame instead of a group.
    """
    def agg(c: Column) -> Column:
        return c.over(w) if w is not None else c

    sxx = agg(F.regr_sxx(y, x))
    syy = agg(F.regr_syy(y, x))
    sxy = agg(F.regr_sxy(y, x))
    r = F.try_divide(sxy, F.sqrt(sxx) * F.sqrt(syy))
    clipped = F.greatest(F.lit(-1.0), F.least(F.lit(1.0), r))
    return F.when((sxx > 0) & (syy > 0), clipped)


def nan_to_null(c: Column) -> Column:
    """NaN becomes NULL; every other value passes through."""
    return F.nanvl(c, F.lit(None).cast("double"))


def normal_interval(mean: Column, sd: Column, n: Column, z: float = 1.96):
    """Closed-form normal interval ``mean -/+ z*sd/sqrt(n)``; NULL below two values."""
    half = F.lit(z) * sd / F.sqrt(n.cast("double"))
    ok = n >= 2
    return F.when(ok, mean - half), F.when(ok, mean + half)
