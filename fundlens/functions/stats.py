"""Distribution functions as JVM-side Column expressions.

Spark has no Student t or normal CDF built in. The regularised incomplete
beta function and the complementary error function of Apache Commons Math,
which ships with Spark, are reached through ``reflect`` so p-values are
computed inside the JVM without a Python worker.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def _d(c) -> Column:
    return (F.col(c) if isinstance(c, str) else c).cast("double")


def regularized_beta(x, a, b) -> Column:
    """I_x(a, b); null when any argument is null."""
    x, a, b = _d(x), _d(a), _d(b)
    call = F.call_function("reflect", F.lit("org.apache.commons.math3.special.Beta"),
                           F.lit("regularizedBeta"), x, a, b).cast("double")
    return F.when(x.isNotNull() & a.isNotNull() & b.isNotNull(), call)


def erfc(x) -> Column:
    x = _d(x)
    call = F.call_function("reflect", F.lit("org.apache.commons.math3.special.Erf"),
                           F.lit("erfc"), x).cast("double")
    return F.when(x.isNotNull(), call)


def t_two_sided_p(t, dof) -> Column:
    """P(|T| > |t|) for Student t with ``dof`` degrees of freedom."""
    t, dof = _d(t), _d(dof)
    ok = t.isNotNull() & dof.isNotNull() & (dof > 0) & ~F.isnan(t)
    return F.when(ok, regularized_beta(dof / (dof + t * t), dof / 2.0, F.lit(0.5)))


def t_cdf(t, dof) -> Column:
    """P(T <= t) for Student t with ``dof`` degrees of freedom."""
    t = _d(t)
    half_tail = t_two_sided_p(t, dof) / 2.0
    return F.when(t >= 0, 1.0 - half_tail).otherwise(half_tail)


def normal_cdf(x) -> Column:
    return 0.5 * erfc(-_d(x) / math.sqrt(2.0))


def normal_two_sided_p(x) -> Column:
    return erfc(F.abs(_d(x)) / math.sqrt(2.0))
