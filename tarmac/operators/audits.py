"""Checks of what was loaded and stored: repeated and contradictory flights, and summaries that disagree."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window, functions as F
from pyspark.sql.types import DoubleType

CAUSES = ("carrier_delay", "weather_delay", "nas_delay", "security_delay", "late_aircraft_delay")
#: Minutes by which the causes of a delay may miss the delay itself.
CAUSE_TOLERANCE = 0.5
#: Words of 64 bits in the bitmap that marks hashes of repeated rows.
BITMAP_WORDS = 1 << 19


def contradictions() -> dict[str, Column]:
    """Conditions under which a flight's row contradicts itself, or lacks its date."""
    cancelled = F.coalesce(F.col("cancelled") == 1, F.lit(False))
    explained = sum((F.coalesce(c, F.lit(0.0)) for c in CAUSES[1:]), F.coalesce(CAUSES[0], F.lit(0.0)))
    # A NaN on either side makes the gap NaN, which Spark orders above every number.
    gap = F.coalesce(F.abs(explained - F.col("arr_delay")) > CAUSE_TOLERANCE, F.lit(True))
    return {
        "n_no_date": F.col("fl_date").isNull(),
        "n_other_year": F.year("fl_date") != F.col("year"),
        "n_cancelled_with_arrival": cancelled & F.col("arr_delay").isNotNull(),
        "n_code_not_cancelled": F.col("cancellation_code").isNotNull() & ~cancelled,
        "n_cause_mismatch": F.coalesce(*CAUSES).isNotNull() & gap,
    }


def repeated_rows(flights: DataFrame) -> DataFrame:
    """Per year, the rows beyond the first of each group of equal rows (``year``, ``n_repeats``).

    Rows are equal when all columns are, NULL and NaN being equal to themselves.  A hash of each row
    is shuffled to find those that come twice.  They are marked in a bitmap of bounded size, which
    every task gets; only rows whose bit is set are shuffled and compared as a whole.
    """
    plain = flights.select(*((F.col(f.name) + 0.0).alias(f.name) if isinstance(f.dataType, DoubleType)
                             else F.col(f.name) for f in flights.schema))  # turns -0.0 into 0.0
    row_hash = F.xxhash64(*plain.columns)
    word, bit = F.pmod(F.shiftright("row_hash", 6), F.lit(BITMAP_WORDS)), F.pmod("row_hash", F.lit(64)).cast("int")
    twice = plain.select(row_hash.alias("row_hash")).groupBy("row_hash").count().where("count > 1")
    bitmap = (twice.select(word.alias("word"), bit.alias("bit"))
              .groupBy("word").agg(F.bit_or(F.expr("shiftleft(1L, bit)")).alias("bits")))
    marked = plain.withColumn("row_hash", row_hash).withColumns({"word": word, "bit": bit})
    return (marked.join(F.broadcast(bitmap), "word").where(F.getbit("bits", F.col("bit")) == 1)
            .groupBy(*plain.columns).count()
            .groupBy("year").agg(F.sum(F.col("count") - 1).alias("n_repeats")))


def loaded_flights_audit(flights: DataFrame) -> DataFrame:
    """Per year: rows, repeated rows, and rows that contradict themselves in one way or another."""
    checks = contradictions()
    counts = flights.groupBy("year").agg(F.count("*").alias("n_rows"),
                                         *(F.count_if(c).alias(name) for name, c in checks.items()))
    return (counts.join(repeated_rows(flights), "year", "left")
            .select("year", "n_rows", F.coalesce("n_repeats", F.lit(0)).alias("n_repeats"), *checks))


def summary_store_check(summaries: dict[str, DataFrame]) -> DataFrame:
    """Whether stored summaries cover the same flights in every year.

    One row for each year found anywhere and each summary, also where it lacks the year.
    ``flights_agree`` tells whether all summaries that count flights have the same number of them in
    that year, and ``cancelled_agree`` the same for cancelled flights.
    """
    def per_year(name: str, table: DataFrame) -> DataFrame:
        sums = [(F.sum(c) if c in table.columns else F.lit(None)).cast("long").alias(c)
                for c in ("n_flights", "n_cancelled")]
        return table.groupBy("year").agg(F.lit(name).alias("summary"), F.count("*").alias("n_rows"), *sums)

    found = reduce(DataFrame.unionByName, (per_year(n, t) for n, t in summaries.items()))
    grid = found.select("year").distinct().withColumn("summary", F.explode(F.array(*map(F.lit, summaries))))
    year = Window.partitionBy("year")

    def agree(column: str) -> Column:
        holders = sum(column in t.columns for t in summaries.values())
        return ((F.count(column).over(year) == holders)
                & F.coalesce(F.min(column).over(year) == F.max(column).over(year), F.lit(False)))
    return (grid.join(found, ["year", "summary"], "left")
            .select("year", "summary", F.coalesce("n_rows", F.lit(0)).alias("n_rows"), "n_flights", "n_cancelled",
                    agree("n_flights").alias("flights_agree"), agree("n_cancelled").alias("cancelled_agree")))
