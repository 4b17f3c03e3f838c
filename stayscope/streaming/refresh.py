"""Keeping the current-listing table and the feature table up to date.

New listing scrapes and incident reports arrive in batches, in any order.
Rebuilding the feature table from scratch for every batch would redo the
whole radius join; instead the job keeps a small set of state tables and
touches only what a batch changes:

* ``listings``  current listings (newest usable scrape per id);
* ``totals``    per current listing: business count, star sum, incident count;
* ``features``  the feature table itself;
* ``changes``   the new totals of the listings that the step touched;
* ``seen``      objectids already counted (repeats across batches add nothing);
* ``points``    incident counts per distinct point.

A scrape batch re-derives the totals of the listings it changed (new, or
moved to a newer scrape) from the static business points and the incident
points. An incident batch adds the counts of its new distinct points to the
listings within range. Either way the touched listings' rows are replaced in the
totals and in the feature table, by id, and all other rows stay as they are.

Incident-sized state is append-only: an incident batch writes only its new
objectids and its new point counts, under ``<table>/step=<n>``, so a batch
costs what the batch holds rather than what all earlier batches held.
Listing-sized state (``listings``, ``totals``, ``features``) is rewritten by the
steps that change it. Each step then appends one row to ``root/log`` naming the
tables it wrote; reads only see steps in the log, so a step that stopped
half way is simply redone on restart, and a batch key already in the log is
skipped. Reading state back from storage also cuts the lineage between steps.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from stayscope.functions.geo import NEIGHBOURHOOD_KM
from stayscope.plans import cleaning
from stayscope.plans.features import (
    business_points,
    features_from_totals,
    incident_points,
    totals_from_points,
)
from stayscope.schemas import FEATURE_SCHEMA

_POINT = ["latitude", "longitude"]
_LISTING_COLUMNS = ("id", "last_scraped", "latitude", "longitude", "bathrooms", "bedrooms", "beds",
                    "review_scores_rating", "review_scores_location", "price")

# Schemas of the state tables; whole tables are rewritten, appended ones grow by step.
_SCHEMAS = {
    "listings": "id bigint, last_scraped date, latitude double, longitude double, "
                "bathrooms double, bedrooms double, beds double, review_scores_rating double, "
                "review_scores_location double, price decimal(12,2)",
    "totals": "id bigint, num_businesses bigint, stars_sum double, num_crimes bigint",
    "changes": "id bigint, num_businesses bigint, stars_sum double, num_crimes bigint",
    "features": FEATURE_SCHEMA,
    "seen": "objectid bigint",
    "points": "latitude double, longitude double, n_crimes bigint",
}
_APPENDED = ("seen", "points")


class FeatureRefresh:
    """Incremental maintenance of current listings and the feature table under ``root``."""

    def __init__(self, spark: SparkSession, root: str, businesses: DataFrame,
                 km: float = NEIGHBOURHOOD_KM):
        self.spark = spark
        self.root = root.rstrip("/")
        self.km = km
        points = business_points(businesses)
        self.business_points = points.select(
            *_POINT, "n_businesses", "stars_sum", F.lit(0).cast("long").alias("n_crimes"))
        self._log = self._read_log()

    # ------------------------------------------------------------ log and state

    def _read_log(self) -> dict[str, tuple[int, tuple[str, ...]]]:
        """Batch key -> (step, tables written) of every committed step."""
        try:
            rows = self.spark.read.parquet(f"{self.root}/log").collect()
        except AnalysisException:
            return {}
        return {r["batch"]: (r["step"], tuple(r["tables"].split(","))) for r in rows}

    def last_step(self) -> int:
        return max((step for step, _ in self._log.values()), default=-1)

    def done(self, batch_key: str) -> bool:
        return batch_key in self._log

    def _steps_writing(self, name: str) -> list[int]:
        return sorted(step for step, tables in self._log.values() if name in tables)

    def state(self, name: str) -> DataFrame:
        """The committed content of one state table."""
        steps = self._steps_writing(name)
        if not steps:
            return self.spark.createDataFrame([], _SCHEMAS[name])
        if name not in _APPENDED:
            return self._step_table(name, steps[-1])
        parts = (self.spark.read.schema(_SCHEMAS[name] + ", step int")
                 .parquet(f"{self.root}/{name}")
                 .where(F.col("step").isin(steps)).drop("step"))
        if name == "points":
            return parts.groupBy(*_POINT).agg(F.sum("n_crimes").cast("long").alias("n_crimes"))
        return parts

    def _step_table(self, name: str, step: int) -> DataFrame:
        return self.spark.read.schema(_SCHEMAS[name]).parquet(f"{self.root}/{name}/step={step}")

    def _replaced(self, name: str, rows: DataFrame, ids: DataFrame) -> DataFrame:
        """A state table with the rows of the given ids replaced."""
        return self.state(name).join(ids, "id", "left_anti").unionByName(rows)

    def _merge(self, batch_key: str, changes: DataFrame, tables: dict[str, DataFrame]) -> None:
        """Commits a step: new totals of some listings, and the other tables it changes."""
        step = self.last_step() + 1
        for name, df in {"changes": changes, **tables}.items():
            df.write.mode("overwrite").parquet(f"{self.root}/{name}/step={step}")
        changes = self._step_table("changes", step)
        listings = self._step_table("listings", step) if "listings" in tables else self.state("listings")
        touched = changes.select("id")
        fresh = features_from_totals(listings.join(touched, "id", "left_semi"), changes, how="inner")
        merged = {"totals": self._replaced("totals", changes, touched), "features": self._replaced("features", fresh, touched)}
        self._commit(batch_key, merged, written=("changes", *tables))

    def _commit(self, batch_key: str, tables: dict[str, DataFrame], written: tuple[str, ...] = ()) -> None:
        step = self.last_step() + 1
        for name, df in tables.items():
            df.write.mode("overwrite").parquet(f"{self.root}/{name}/step={step}")
        names = (*written, *tables)
        entry = self.spark.createDataFrame([(step, batch_key, ",".join(names))],
                                           "step int, batch string, tables string")
        entry.write.mode("append").parquet(f"{self.root}/log")
        self._log[batch_key] = (step, names)

    # ------------------------------------------------------------ batches

    def add_listings(self, batch_key: str, cleaned_scrapes: DataFrame) -> bool:
        """Merge cleaned scrapes; returns False when the batch was already applied."""
        if self.done(batch_key):
            return False
        standing = self.state("listings")
        merged = cleaning.upsert_newest(standing, cleaned_scrapes.select(*_LISTING_COLUMNS))
        changed = merged.join(standing.select("id", "last_scraped"), ["id", "last_scraped"],
                              "left_anti")
        incident_pts = self.state("points").select(
            *_POINT, F.lit(0).cast("long").alias("n_businesses"),
            F.lit(None).cast("double").alias("stars_sum"), "n_crimes")
        fresh = totals_from_points(changed, self.business_points.unionByName(incident_pts), self.km)
        fresh = (changed.select("id").join(fresh, "id", "left")
                 .select("id",
                         F.coalesce("num_businesses", F.lit(0)).cast("long").alias("num_businesses"),
                         "stars_sum",
                         F.coalesce("num_crimes", F.lit(0)).cast("long").alias("num_crimes")))
        self._merge(batch_key, fresh, {"listings": merged})
        return True

    def add_incidents(self, batch_key: str, reports: DataFrame) -> bool:
        """Count new incident reports; returns False when the batch was already applied."""
        if self.done(batch_key):
            return False
        new = (cleaning.clean_incidents(reports).select("objectid", *_POINT)
               .join(self.state("seen"), "objectid", "left_anti"))
        delta_points = incident_points(new)
        delta = totals_from_points(
            self.state("listings"),
            delta_points.select(*_POINT, F.lit(0).cast("long").alias("n_businesses"),
                                F.lit(None).cast("double").alias("stars_sum"), "n_crimes"),
            self.km).select("id", F.col("num_crimes").alias("added"))
        changes = self.state("totals").join(delta, "id").select(
            "id", "num_businesses", "stars_sum", (F.col("num_crimes") + F.col("added")).cast("long").alias("num_crimes"))
        self._merge(batch_key, changes, {"seen": new.select("objectid"), "points": delta_points})
        return True

    # ------------------------------------------------------------ results

    def current_listings(self) -> DataFrame:
        return self.state("listings")

    def feature_table(self) -> DataFrame:
        """The standing feature table."""
        return self.state("features")


def merge_newest(standing: DataFrame | None, delivered: DataFrame) -> DataFrame:
    """The current listings after a delivery of cleaned scrapes."""
    return cleaning.current_listings(delivered) if standing is None else cleaning.upsert_newest(standing, delivered)


def upsert_deliveries(spark: SparkSession, root: str, deliveries: list[tuple[str, DataFrame]],
                      merge: Callable[[DataFrame | None, DataFrame], DataFrame] = merge_newest) -> DataFrame:
    """Merge cleaned scrape deliveries one at a time into the standing table under ``root``.

    ``merge`` makes the new version from the standing one, None at first, and the
    delivery; by default it keeps current listings. Each version gets a folder of
    its own, and a row in ``root/log`` once it is complete. A later call starts
    from the newest logged version and skips deliveries already in the log, so
    stopping half way or delivering again changes nothing.
    """
    log = f"{root.rstrip('/')}/log"
    try:
        steps = spark.read.schema("step int, delivery string, path string").parquet(log).orderBy("step").collect()
    except AnalysisException:
        steps = []
    done = {row.delivery for row in steps}
    standing = spark.read.parquet(steps[-1].path) if steps else None
    for key, delivered in deliveries:
        if key in done:
            continue
        path = f"{root.rstrip('/')}/version-{uuid.uuid4().hex}"
        merge(standing, delivered).write.parquet(path)
        spark.createDataFrame([(len(done), key, path)], "step int, delivery string, path string") \
            .write.mode("append").parquet(log)
        done.add(key)
        standing = spark.read.parquet(path)
    return standing
