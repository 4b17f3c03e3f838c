"""City maps: listing prices, businesses and incidents per grid cell.

Cells are fixed steps of latitude and longitude (0.01 degrees by default,
about 1.1 km by 0.8 km at the city's latitude), which is what a map layer
draws. Listings, businesses and incidents are unioned into one table of
weighted rows and reduced by one aggregation keyed by cell; partial
aggregation before the shuffle turns a dense spot into one row per map task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CELL_DEGREES = 0.01
#: Shares of the prices in a cell that lie at or below each reported price.
PRICE_SHARES = {"price_p10": 0.1, "price_p25": 0.25, "price_median": 0.5, "price_p75": 0.75, "price_p90": 0.9}


def _cell(df: DataFrame, step: float) -> DataFrame:
    return (df.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
            .withColumns({"cell_row": F.floor((F.col("latitude") + 90.0) / step),
                          "cell_col": F.floor((F.col("longitude") + 180.0) / step)}))


def _centre(step: float) -> list[Column]:
    return [((F.col("cell_row") + 0.5) * step - 90.0).alias("cell_latitude"),
            ((F.col("cell_col") + 0.5) * step - 180.0).alias("cell_longitude")]


def price_grid(listings: DataFrame, businesses: DataFrame, incidents: DataFrame,
               step: float = CELL_DEGREES) -> DataFrame:
    """Per cell with any row: centre, listing count and mean price, business
    count and mean stars, incident count."""
    zero = F.lit(0).cast("long")
    none = F.lit(None).cast("double")
    one = F.lit(1).cast("long")
    rows = (_cell(listings, step).select("cell_row", "cell_col", one.alias("l"),
                                         F.col("price").cast("double").alias("p"),
                                         zero.alias("b"), none.alias("s"), zero.alias("c"))
            .unionByName(_cell(businesses, step).select(
                "cell_row", "cell_col", zero.alias("l"), none.alias("p"), one.alias("b"),
                F.col("stars").alias("s"), zero.alias("c")))
            .unionByName(_cell(incidents, step).select(
                "cell_row", "cell_col", zero.alias("l"), none.alias("p"), zero.alias("b"),
                none.alias("s"), one.alias("c"))))
    return rows.groupBy("cell_row", "cell_col").agg(
        F.sum("l").alias("listings"), F.avg("p").alias("mean_price"),
        F.sum("b").alias("businesses"), F.avg("s").alias("mean_stars"),
        F.sum("c").alias("incidents"),
    ).select(
        *_centre(step),
        "listings", "mean_price", "businesses", "mean_stars", "incidents")


def merge_price_sketches(standing: DataFrame | None, delivered: DataFrame, step: float = CELL_DEGREES) -> DataFrame:
    """(cell_row, cell_col, prices): quantile sketches of all prices asked so far, after a delivery of scrapes.

    A sketch has a few kilobytes, however many prices it stands for, and merging two
    is as good as one over both. So a delivery costs its own rows and one row per
    cell, and older scrapes aren't read again.
    """
    new = (_cell(delivered, step).groupBy("cell_row", "cell_col")
           .agg(F.kll_sketch_agg_double(F.col("price").cast("double")).alias("prices")))
    if standing is None:
        return new
    return (standing.unionByName(new).groupBy("cell_row", "cell_col")
            .agg(F.kll_merge_agg_double("prices").alias("prices")))


def price_percentiles(sketches: DataFrame, step: float = CELL_DEGREES) -> DataFrame:
    """Per cell: its centre, how many prices were asked there, and their percentiles."""
    return sketches.select(
        *_centre(step), F.kll_sketch_get_n_double("prices").alias("prices_seen"),
        *(F.kll_sketch_get_quantile_double("prices", F.lit(share)).alias(name) for name, share in PRICE_SHARES.items()))
