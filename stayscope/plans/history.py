"""Price history of listings: periods of one price, kept current scrape by scrape.

A period remembers the scrapes that confirm it, as a late scrape of another
price splits it between two of them. A delivery rebuilds the periods of the
listings it holds and leaves all others as they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stayscope.plans.cleaning_sql import CLEAN_LISTINGS_CTE

# listing_price_history: neighbouring scrapes of equal price joined into periods.
PRICE_HISTORY_SQL = (
    f"WITH {CLEAN_LISTINGS_CTE}, marked AS (SELECT id, last_scraped, price, "
    "price IS DISTINCT FROM lag(price) OVER (PARTITION BY id ORDER BY last_scraped) AS starts FROM clean_l) "
    "SELECT id, last_scraped AS valid_from, "
    "lead(last_scraped) OVER (PARTITION BY id ORDER BY last_scraped) AS valid_to, price FROM marked WHERE starts")


def price_periods(scrapes: DataFrame) -> DataFrame:
    """(id, valid_from, valid_to, price, scrapes) from one (id, last_scraped, price) row per scrape."""
    by_date = Window.partitionBy("id").orderBy("last_scraped")
    before = F.lag("price").over(by_date)
    numbered = (scrapes.withColumn("starts", (before.isNull() | (before != F.col("price"))).cast("int"))
                .withColumn("period", F.sum("starts").over(by_date)))
    periods = numbered.groupBy("id", "period").agg(
        F.min("last_scraped").alias("valid_from"), F.min("price").alias("price"),
        F.sort_array(F.collect_list("last_scraped")).alias("scrapes"))
    next_start = F.lead("valid_from").over(Window.partitionBy("id").orderBy("valid_from"))
    return periods.select("id", "valid_from", next_start.alias("valid_to"), "price", "scrapes")


def merge_history(standing: DataFrame | None, delivered: DataFrame) -> DataFrame:
    """The standing periods after a delivery of cleaned scrapes, in whatever order deliveries come."""
    new = delivered.select("id", "last_scraped", "price")
    if standing is None:
        return price_periods(new.dropDuplicates(["id", "last_scraped"]))
    ids = new.select("id").distinct()
    known = standing.join(ids, "id", "left_semi").select("id", F.explode("scrapes").alias("last_scraped"), "price")
    rebuilt = price_periods(known.unionByName(new).dropDuplicates(["id", "last_scraped"]))
    return standing.join(ids, "id", "left_anti").unionByName(rebuilt)
