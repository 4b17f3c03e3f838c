"""Incidents near a listing in the time before each of its scrapes.

Reports are counted per place for each scrape date whose days they fall into. A
listing then adds up the counts of its own scrape date within the radius, so no pair
of a listing and a report is made.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayscope.functions.geo import NEIGHBOURHOOD_KM
from stayscope.operators.radius import radius_sums

RECENT_DAYS = 90


def recent_incidents(scrapes: DataFrame, incidents: DataFrame, days: int = RECENT_DAYS,
                     km: float = NEIGHBOURHOOD_KM) -> DataFrame:
    """(id, last_scraped, num_recent_crimes): reports within ``km`` in the ``days`` days before each scrape.

    ``scrapes``: cleaned listings, one row per id and date; ``incidents``: cleaned
    ones with their ``reporteddate``. The day of the scrape itself doesn't count.
    """
    before = F.sequence(F.date_sub("last_scraped", days), F.date_sub("last_scraped", 1))
    counted = scrapes.select("last_scraped").distinct().withColumn("day", F.explode(before))
    reports = (incidents.groupBy("latitude", "longitude", F.to_date("reporteddate").alias("day")).agg(F.count(F.lit(1)).alias("reports"))
               .join(counted, "day").groupBy("latitude", "longitude", "last_scraped").agg(F.sum("reports").alias("found")))
    near = radius_sums(scrapes.select("id", "last_scraped", "latitude", "longitude"), reports, km, ("found",), also=("last_scraped",))
    return scrapes.select("id", "last_scraped").join(near, ["id", "last_scraped"], "left").select(
        "id", "last_scraped", F.coalesce("found", F.lit(0)).cast("long").alias("num_recent_crimes"))
