"""Distribution functions as Spark SQL expressions.

Spark ships Apache Commons Math; its regularised incomplete beta function is
reached with ``try_reflect`` so that p-values are computed JVM-side, per row,
with no Python in the loop.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def student_t_two_sided_p(t: str, df: str) -> Column:
    """Two-sided p-value of Student's t for SQL expressions ``t`` and ``df``.

    p = I(df / (df + t^2); df / 2, 1 / 2). With many degrees of freedom that
    argument rounds to 1, so above 30,000 the normal tail and two terms of its
    expansion in 1 / df are used. An infinite |t| gives 0 and a null input or
    non-positive ``df`` gives null.
    """
    x, n = f"abs(cast({t} as double))", f"cast({df} as double)"
    normal = (f"cast(try_reflect('org.apache.commons.math3.special.Erf', 'erfc', "
              f"cast({x} / sqrt(2.0D) as double)) as double)")
    terms = (f"({x} * ({x} * {x} + 1) / (2 * {n}) + {x} * (3 * pow({x}, 6) - 7 * pow({x}, 4) "
             f"- 5 * {x} * {x} - 3) / (48 * {n} * {n}))")
    return F.expr(
        f"CASE WHEN ({t}) IS NULL OR ({df}) IS NULL OR ({df}) <= 0 OR isnan({x}) THEN NULL "
        f"WHEN {x} = double('infinity') THEN 0.0D "
        f"WHEN {n} > 30000 THEN {normal} + exp(-{x} * {x} / 2) / sqrt(2 * pi()) * {terms} "
        f"ELSE cast(try_reflect('org.apache.commons.math3.special.Beta', 'regularizedBeta', "
        f"{n} / ({n} + {x} * {x}), {n} / 2, cast(0.5 as double)) as double) END"
    )
