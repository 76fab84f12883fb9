"""Sets of addresses as the fewest network ranges.

An address is a string of hex digits.  Addresses that share all but their last 16
bits form a group of at most 65,536, in which neighbours are joined into runs and
runs are cut into the largest aligned blocks.  Groups found to be full take part
again one level up, as single members of a shorter prefix.
"""

from __future__ import annotations

import ipaddress

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from ..session import run_folder


def _hex_digits(text: str | None) -> str | None:
    try:
        return None if text is None or "%" in text else ipaddress.ip_address(text.strip()).packed.hex()
    except ValueError:
        return None


@F.pandas_udf(StringType())
def address_digits(texts: pd.Series) -> pd.Series:
    """8 hex digits for an IPv4 address, 32 for an IPv6 one without a zone, null for any other text."""
    return texts.map(_hex_digits)


def _blocks(members: DataFrame) -> DataFrame:
    """The largest aligned blocks of 2^size members within each group of 65,536."""
    group = ["bits", "prefix"]
    placed = members.select(
        "bits", F.expr("left(digits, length(digits) - 4)").alias("prefix"),
        F.conv(F.right("digits", F.lit(4)), 16, 10).cast("long").alias("at"))
    order = Window.partitionBy(*group).orderBy("at")
    runs = placed.withColumn("run", F.col("at") - F.row_number().over(order)).groupBy(*group, "run").agg(
        F.min("at").alias("first"), F.max("at").alias("last"))
    # Of the aligned blocks of one size in a run, only the outer two may lack the neighbour that doubles them.
    sizes = runs.withColumn("size", F.explode(F.sequence(F.lit(0), F.lit(16)))).withColumns({
        "low": F.expr("(first + shiftleft(1L, size) - 1) div shiftleft(1L, size)"),
        "high": F.expr("(last + 1) div shiftleft(1L, size) - 1"),
    }).where("low <= high")
    outer = F.array_compact(F.array(F.when(F.col("low") % 2 == 1, F.col("low")), F.when(F.col("high") % 2 == 0, F.col("high"))))
    return sizes.select(*group, "size", F.explode(F.array_distinct(outer)).alias("block"))


def fewest_ranges(addresses: DataFrame, column: str = "ip") -> DataFrame:
    """The smallest set of ranges that hold exactly the addresses in ``column``: ``network``, ``addresses``.

    Spellings of one address count once; texts that are no address are left out.
    """
    spark = addresses.sparkSession
    members = addresses.select(F.trim(column).alias("ip")).distinct().select(address_digits("ip").alias("digits"))
    members = members.where(F.col("digits").isNotNull()).distinct().withColumn("bits", 4 * F.length("digits"))
    folder, levels = run_folder(spark, "ranges"), []
    while True:  # at most eight levels: an IPv6 address has eight times 16 bits
        path = f"{folder}/{len(levels)}"
        _blocks(members).write.parquet(path)
        blocks = spark.read.parquet(path)
        full = (F.col("size") == 16) & (F.col("prefix") != "")
        levels.append(blocks.where(~full))
        members = blocks.where(full).select("bits", F.col("prefix").alias("digits"))
        if members.isEmpty():
            break
    found = levels[0]
    for level in levels[1:]:
        found = found.unionByName(level)
    start = F.expr("rpad(concat(prefix, lpad(lower(hex(shiftleft(block, size))), 4, '0')), bits div 4, '0')")
    length = F.expr("4 * length(prefix) + 16 - size")
    dotted = F.expr("array_join(transform(sequence(1, 7, 2), i -> conv(substring(start, i, 2), 16, 10)), '.')")
    grouped = F.expr("array_join(transform(sequence(1, 29, 4), i -> substring(start, i, 4)), ':')")
    return found.withColumns({"start": start, "length": length}).select(
        F.concat(F.when(F.col("bits") == 32, dotted).otherwise(grouped), F.lit("/"), "length").alias("network"),
        F.expr("shiftleft(1L, bits - length)").alias("addresses"))
