"""Features from text the model does not read: title, deck, and who travelled together."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def title(name: Column) -> Column:
    """The text between the first comma and the next full stop, as in ``Surname, Title. Given``."""
    return F.nullif(F.trim(F.regexp_extract(name, r"^[^,]*,([^.]*)\.", 1)), F.lit(""))


def deck(cabin: Column) -> Column:
    """The first character of a cabin that is not a space."""
    return F.nullif(F.substring(F.ltrim(cabin), 1, 1), F.lit(""))


def party_sizes(*tables: DataFrame) -> DataFrame:
    """``(ticket, party_size)``: different passengers who hold a ticket of exactly that text, in any of the tables.

    Passengers are made distinct before they are counted, so a ticket that
    very many rows share costs its tasks one row per passenger at most.
    """
    held = tables[0].select("ticket", "passenger_id")
    for table in tables[1:]:
        held = held.unionByName(table.select("ticket", "passenger_id"))
    return held.distinct().groupBy("ticket").agg(F.count(F.lit(1)).alias("party_size"))


def with_travel_party(df: DataFrame, sizes: DataFrame) -> DataFrame:
    """Adds ``title``, ``deck``, ``party_size`` and ``fare_per_person`` (NULL without a fare).

    A passenger whose ticket is not in ``sizes`` travels alone. One ticket may
    belong to most rows; adaptive execution splits such a join.
    """
    fare = F.when(~F.isnan("fare"), F.col("fare"))
    joined = df.join(sizes, "ticket", "left").withColumn("party_size", F.coalesce("party_size", F.lit(1)).cast("long"))
    return joined.select(
        *df.columns, title(F.col("name")).alias("title"), deck(F.col("cabin")).alias("deck"), "party_size",
        (fare / F.col("party_size")).alias("fare_per_person"),
    )
