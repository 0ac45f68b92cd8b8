"""p-values of t and F statistics as Spark column expressions.

Spark SQL has no t or F distribution function, so both are written with the
regularised incomplete beta function of Apache Commons Math, which ships
with Spark, called through ``try_reflect``:

* two-sided t:  ``p = I(nu / (nu + t^2); nu/2, 1/2)``
* upper F:      ``p = I(nu2 / (nu2 + nu1 F); nu2/2, nu1/2)``
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_BETA = "org.apache.commons.math3.special.Beta"


def regularized_beta(x: Column, a: Column, b: Column) -> Column:
    """``I_x(a, b)``; NULL when any input is NULL or the call fails."""
    out = F.call_function(
        "try_reflect", F.lit(_BETA), F.lit("regularizedBeta"),
        x.cast("double"), a.cast("double"), b.cast("double"),
    ).cast("double")
    return F.when(x.isNotNull() & a.isNotNull() & b.isNotNull(), out)


def t_two_sided_p(t: Column, df: Column) -> Column:
    """Two-sided p-value of Student's t with ``df`` degrees of freedom."""
    x = df / (df + t * t)
    return F.when(t.isNull() | df.isNull() | (df <= 0), F.lit(None).cast("double")).otherwise(
        regularized_beta(x, df / 2.0, F.lit(0.5))
    )


def f_upper_p(f: Column, df1: Column, df2: Column) -> Column:
    """Upper-tail p-value of an F statistic with ``(df1, df2)`` degrees of freedom."""
    x = df2 / (df2 + df1 * f)
    return F.when(f.isNull() | (df1 <= 0) | (df2 <= 0), F.lit(None).cast("double")).otherwise(
        regularized_beta(x, df2 / 2.0, df1 / 2.0)
    )


def corr_p(r: Column, n: Column) -> Column:
    """Two-sided p-value of Pearson's r over n pairs (t = r sqrt((n-2)/(1-r^2))).

    ``|r| = 1`` with ``n > 2`` gives 0; NULL r gives NULL.
    """
    dfree = (n - 2).cast("double")
    t = r * F.sqrt(F.try_divide(dfree, 1.0 - r * r))
    return (
        F.when(r.isNull() | (n <= 2), F.lit(None).cast("double"))
        .when(F.abs(r) >= 1.0, F.lit(0.0))
        .otherwise(t_two_sided_p(t, dfree))
    )
