"""Comparing tables with their copies, reading again only what differs.

Rows are summed up as hashes in parts of the key's range (text keys: of their
hashes' range). Equal tables are
done after that one aggregate. Where sums differ, the rows of those parts are
read again and summed by key, and only the rows of differing keys are
compared column by column. Source and copy count with opposite signs, so what
is equal cancels out, repeated rows included; nothing is joined and no key is
too frequent for partial sums.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from viewbridge.sources.tables import stored

#: Parts that a table's key range is divided into; so many sums pass through the driver at most.
PARTS = 4096
#: The part of rows without a key.
NO_KEY = -1
DIFFERENCE = "key_value string, difference string, source_rows long, copy_rows long"


def signed_rows(source: DataFrame, copy: DataFrame) -> DataFrame:
    """Rows of both tables: key (first column), row (all columns) and sign, 1 in the source and -1 in the copy."""
    def side(df: DataFrame, sign: int) -> DataFrame:
        return df.select(F.col(f"`{source.columns[0]}`").alias("key"),
                         F.struct(*[F.col(f"`{c}`") for c in source.columns]).alias("row"), F.lit(sign).alias("sign"))

    return side(source, 1).unionAll(side(copy, -1))


def unequal(rows: DataFrame, by: Column) -> DataFrame:
    """The values ``at`` of ``by`` whose rows do not cancel out."""
    fields = [F.col("row").getField(f.name) for f in rows.schema["row"].dataType]
    # Hashing skips nulls, so where they are is hashed too.
    value = F.xxhash64(*fields, *[f.isNull() for f in fields]).cast("decimal(20,0)")
    return (rows.groupBy(by.alias("at")).agg(F.sum("sign").alias("n"), F.sum(value * F.col("sign")).alias("total"))
            .filter("n <> 0 OR total <> 0").select("at"))


def table_difference(source: DataFrame, copy: DataFrame) -> DataFrame:
    """Keys (values of the first column) whose rows differ, with the rows left over on each side.

    Rows are equal if all columns are; null equals null and order does not
    matter. ``difference`` is "missing" if only source rows are left, "extra"
    if only rows of the copy are, else "changed".
    """
    rows, numbers = signed_rows(source, copy), isinstance(source.schema[0].dataType, T.IntegralType)
    if numbers:
        low, high = (value or 0 for value in rows.agg(F.min("key"), F.max("key")).first())
        width = (high - low) // PARTS + 1
        part = F.floor((F.col("key") - F.lit(low)) / width)
    else:
        part = F.pmod(F.xxhash64("key"), F.lit(PARTS))
    part = F.coalesce(part, F.lit(NO_KEY))
    parts = [row["at"] for row in unequal(rows, part).collect()]  # PARTS rows and one for null at most
    if not parts:
        return source.sparkSession.createDataFrame([], DIFFERENCE)
    rows = rows.filter(part.isin(parts))
    if numbers and NO_KEY not in parts:  # a plain range reaches the scans, which then skip files or rows
        rows = rows.filter(F.col("key").between(low + min(parts) * width, low + (max(parts) + 1) * width - 1))
    # Written first, the keys have a known size: while they are few, they go to the rows, not the rows to them.
    keys = stored(unequal(rows, F.col("key")), "differing-keys")
    left = (rows.join(keys, F.col("key").eqNullSafe(F.col("at")), "left_semi")
            .groupBy("key", "row").agg(F.sum("sign").alias("left")).filter("left <> 0")
            .groupBy("key").agg(F.sum(F.greatest("left", F.lit(0))).alias("source_rows"),
                                F.sum(F.greatest(-F.col("left"), F.lit(0))).alias("copy_rows")))
    kind = F.when(F.col("copy_rows") == 0, "missing").when(F.col("source_rows") == 0, "extra").otherwise("changed")
    return left.select(F.col("key").cast("string").alias("key_value"), kind.alias("difference"), "source_rows", "copy_rows")


def table_set_difference(sources: dict[str, DataFrame], copies: dict[str, DataFrame]) -> DataFrame:
    """The differences of several tables, with their names in lower case."""
    return reduce(DataFrame.unionAll, [
        table_difference(source, copies[name]).select(F.lit(name.lower()).alias("table_name"), "*")
        for name, source in sources.items()])
