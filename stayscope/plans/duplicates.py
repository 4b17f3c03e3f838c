"""Flats that are listed under several ids.

Published coordinates are blurred, so one flat's listings lie close together but
not at one point. They agree in what doesn't change with the advertisement, the
rooms and the kind of flat, and either belong to one host or offer nearly the
same amenities.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stayscope.operators.components import components
from stayscope.operators.radius import radius_join
from stayscope.operators.sampling import hash_split
from stayscope.plans.training import SPLIT_SEED, TRAIN_FRACTION

# Twice the distance by which published coordinates are blurred.
BLUR_KM = 0.2
# Share of common amenities from which two lists count as one.
LIKENESS = 0.8
_SAME = ("room_type", "property_type", "accommodates", "bedrooms", "bathrooms", "beds")


def amenity_set(amenities: Column | str) -> Column:
    """The distinct entries of a brace list such as ``{Wifi,"Hot water"}``, lower-cased."""
    entries = F.split(F.lower(F.regexp_replace(amenities, '[{}"]', "")), ",")
    return F.filter(F.array_distinct(F.transform(entries, F.trim)), lambda entry: entry != "")


def duplicate_flats(listings: DataFrame, hosts: DataFrame, folder: str, km: float = BLUR_KM, likeness: float = LIKENESS) -> DataFrame:
    """(id, flat_id, listings, part) for every current listing whose flat has several ids.

    ``hosts``: (id, host_id). ``flat_id`` is the flat's lowest id, ``listings`` how
    many ids it has. ``part`` puts the whole flat into the train or the test part
    of the price models. A listing with a missing room count or kind matches none.
    """
    kinds = F.struct(*_SAME)
    complete = [F.col(name).isNotNull() for name in _SAME]
    rows = listings.where(F.forall(F.array(*complete), lambda x: x)).join(hosts, "id").select(
        "id", "latitude", "longitude", kinds.alias("kind"), "host_id", amenity_set("amenities").alias("offers"))
    other = rows.withColumnsRenamed({"id": "b", "kind": "other_kind", "host_id": "other_host", "offers": "other_offers"})
    common, every = F.size(F.array_intersect("offers", "other_offers")), F.size(F.array_union("offers", "other_offers"))
    links = radius_join(rows.withColumnRenamed("id", "a"), other, km).where(
        (F.col("a") < F.col("b")) & (F.col("kind") == F.col("other_kind"))
        & ((F.col("host_id") == F.col("other_host")) | ((every > 0) & (common >= likeness * every))))
    flats = components(links, folder).withColumnRenamed("component", "flat_id")
    sizes = flats.groupBy("flat_id").agg(F.count(F.lit(1)).alias("listings"))
    return hash_split(flats.join(sizes, "flat_id"), "flat_id", TRAIN_FRACTION, SPLIT_SEED).select("id", "flat_id", "listings", "part")
