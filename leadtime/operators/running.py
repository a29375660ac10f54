"""Running totals over long histories without a window over a whole history."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def totals_up_to(rows: DataFrame, events: DataFrame, by: list[str], position: str, values: list[str],
                 span: int) -> DataFrame:
    """``rows`` with the total of each of ``values`` over the events of its ``by`` key whose
    ``position`` (a whole number) is at most its own.

    One key may hold much of all events, so positions are cut into spans.  Totals of earlier spans
    come from a table with one row per key and span, whose size the range of positions bounds;
    only events within a row's own span are added up one by one.  Rows with a NULL key or
    position have totals of 0.
    """
    known = events.select(*by, position, *values).dropna(subset=[*by, position])
    both = (rows.withColumns({v: F.lit(0) for v in values} | {"_asked": F.lit(True)})
            .unionByName(known.withColumn("_asked", F.lit(False)), allowMissingColumns=True)
            .withColumn("_span", F.col(position) - F.pmod(F.col(position), F.lit(span))))
    cell = [*by, "_span"]
    earlier = Window.partitionBy(*by).orderBy("_span").rowsBetween(Window.unboundedPreceding, -1)
    before = both.dropna(subset=cell).groupBy(*cell).agg(*[F.sum(v).alias(v) for v in values]).select(
        *cell, *[F.sum(v).over(earlier).alias(f"_earlier_{v}") for v in values])
    up_to = Window.partitionBy(*cell).orderBy(position).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    within = both.withColumns({v: F.sum(v).over(up_to) for v in values}).where("_asked")
    return (within.join(before, cell, "left")
            .withColumns({v: F.col(v) + F.coalesce(f"_earlier_{v}", F.lit(0)) for v in values})
            .select(*rows.columns, *values))
