"""Statistics expressions that never raise under ANSI mode."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def pearson(x, y) -> Column:
    """Pearson correlation over rows where both values are non-null (aggregate expression).

    Null when fewer than two pairs or either variance is zero. Spark's ``corr`` raises a
    division-by-zero error under ANSI mode on a constant column; this form returns null.
    """
    x, y = _col(x), _col(y)
    r = F.try_divide(F.regr_sxy(y, x), F.sqrt(F.regr_sxx(y, x) * F.regr_syy(y, x)))
    return F.when(varies(x, y) & varies(y, x), F.greatest(F.lit(-1.0), F.least(F.lit(1.0), r)))


def varies(x, y) -> Column:
    """Whether ``x`` varies over rows where both values are non-null (aggregate expression). Means of
    equal values may differ in their last bits; that isn't a variance."""
    x, y = _col(x), _col(y)
    return F.regr_sxx(y, x) > 1e-24 * F.regr_count(y, x) * F.regr_avgx(y, x) * F.regr_avgx(y, x)


def pair_count(x, y) -> Column:
    """Number of rows where both values are non-null (aggregate expression)."""
    return F.regr_count(_col(y), _col(x))


def pearson_from_sums(n, sx, sy, sxx, syy, sxy, x_constant, y_constant) -> Column:
    """Pearson correlation from pair count and sums, for pairs counted without materialising them.

    ``x_constant``/``y_constant`` are exact zero-variance tests (min == max), because the
    sum form leaves rounding noise where the true variance is zero.
    """
    vx = sxx - sx * sx / n
    vy = syy - sy * sy / n
    cxy = sxy - sx * sy / n
    r = F.try_divide(cxy, F.sqrt(vx * vy))
    ok = (n >= 2) & ~x_constant & ~y_constant & (vx > 0) & (vy > 0)
    return F.when(ok, F.greatest(F.lit(-1.0), F.least(F.lit(1.0), r)))


def round_half_away(c, scale: int = 2) -> Column:
    """Round halves away from zero on the value's shortest decimal form (1.005 -> 1.01).

    Spark's ``round`` on doubles rounds the shortest decimal representation half-up and
    never returns -0.0, which is the rule the study uses.
    """
    return F.round(_col(c), scale)
