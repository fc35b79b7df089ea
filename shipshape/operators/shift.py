"""How far two tables' columns differ in distribution."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shipshape.session import materialize


def running_sums(df: DataFrame, order: list[str], columns: list[str]) -> DataFrame:
    """Replace each of ``columns`` by its sum over all rows up to this one; ``order`` differs in every row.

    Rows are sorted into ranges and summed up within them. Only each range's total passes through the
    Spark driver.
    """
    ranged = materialize(df.repartitionByRange(*order).withColumn("__range", F.spark_partition_id()))
    totals = ranged.groupBy("__range").agg(F.min(F.struct(*order)).alias("at"), *[F.sum(c).alias(c) for c in columns])
    sums, before = [0] * len(columns), []
    for r in totals.orderBy("at").collect():
        before.append((r["__range"], *sums))
        sums = [s + r[c] for s, c in zip(sums, columns)]
    names = [f"__before_{c}" for c in columns]
    start = df.sparkSession.createDataFrame(before, ", ".join(["__range int", *(f"`{n}` bigint" for n in names)]))
    upto = Window.partitionBy("__range").orderBy(*order)
    added = {c: F.col(n) + F.sum(c).over(upto) for c, n in zip(columns, names)}
    return ranged.join(F.broadcast(start), "__range").withColumns(added).drop("__range", *names)


def _counts(df: DataFrame, columns: list[str], kind: str, side: str) -> DataFrame:
    """(column_name, value, before, after): how often each value occurs, on one of the two sides."""
    cells = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast(kind).alias("value")) for c in columns])
    counts = df.select(F.inline(cells)).where("value IS NOT NULL").groupBy("column_name", "value").agg(F.count("*").alias("n"))
    own = {s: F.col("n") if s == side else F.lit(0).cast("bigint") for s in ("before", "after")}
    return counts.select("column_name", "value", *[v.alias(s) for s, v in own.items()])


def distribution_distances(before: DataFrame, after: DataFrame, numbers: list[str], texts: list[str]) -> dict[str, float]:
    """Per column with values on both sides, how far their distributions are apart, from 0 to 1.

    For numbers it is the largest difference between the shares of values up to any bound, for texts
    half the sum of the differences in each value's share. Missing values don't count.
    """
    found = {}
    for columns, kind in ((numbers, "double"), (texts, "string")):
        if not columns:
            continue
        both = _counts(before, columns, kind, "before").unionByName(_counts(after, columns, kind, "after"))
        values = materialize(both.groupBy("column_name", "value").agg(F.sum("before").alias("before"), F.sum("after").alias("after")))
        totals = values.groupBy("column_name").agg(F.sum("before").alias("all_before"), F.sum("after").alias("all_after"))
        if kind == "double":
            # Sums run on from column to column, in order of their names.
            values = running_sums(values, ["column_name", "value"], ["before", "after"])
            rows, skipped = [], [0, 0]
            for r in sorted(totals.collect()):
                rows.append((*r, *skipped))
                skipped = [skipped[0] + r["all_before"], skipped[1] + r["all_after"]]
            schema = "column_name string, all_before bigint, all_after bigint, skip_before bigint, skip_after bigint"
            totals = before.sparkSession.createDataFrame(rows, schema)
        else:
            totals = totals.withColumns({"skip_before": F.lit(0), "skip_after": F.lit(0)})
        shares = [F.try_divide(F.col(s) - F.col(f"skip_{s}"), F.col(f"all_{s}")) for s in ("before", "after")]
        apart = F.abs(shares[0] - shares[1])
        distance = F.max(apart) if kind == "double" else F.sum(apart) / 2
        rows = values.join(F.broadcast(totals), "column_name").groupBy("column_name").agg(distance.alias("distance")).collect()
        found |= {r["column_name"]: r["distance"] for r in rows}
    return found
