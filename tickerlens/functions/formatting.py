"""Number formatting for the text reports.

Report lines write doubles the way Java's ``Double.toString`` does: at least
one digit after the point, scientific notation ``d.dddE<exp>`` when the
magnitude is at least 10 million or below 0.001 (zero excepted), plain
otherwise (``0.0``, ``-2.5``, ``1.0E7``, ``1.5E-4``).  Spark's string cast of a
double follows the same rules, so the formatting stays inside the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def report_double(c: Column | str) -> Column:
    """Render a double for a report line; a null is written as NaN."""
    col = F.col(c) if isinstance(c, str) else c
    return F.coalesce(col.cast("double").cast("string"), F.lit("NaN"))


def report_int(c: Column | str) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return col.cast("bigint").cast("string")
