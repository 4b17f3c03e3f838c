"""Business category text to label sets, and the food-label test."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The 21 category labels that make a business count as a food business.
FOOD_LABELS = (
    "Restaurants", "Food", "Nightlife", "Bars", "Sandwiches", "Coffee & Tea", "Fast Food",
    "American (Traditional)", "Pizza", "Burgers", "Breakfast & Brunch", "Specialty Food",
    "American (New)", "Italian", "Mexican", "Chinese", "Bakeries", "Grocery", "Desserts",
    "Cafes", "Ice Cream & Frozen Yogurt",
)

LABEL_SEPARATOR = ", "


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def label_set(categories: Column | str) -> Column:
    """Distinct labels of a ``", "``-joined text, sorted by code point; NULL stays NULL.

    Labels are not trimmed or case-folded: ``"Food "`` and ``"food"`` are
    different labels from ``"Food"``.
    """
    return F.array_sort(F.array_distinct(F.split(_col(categories), LABEL_SEPARATOR, -1)))


def _food_array() -> Column:
    return F.array(*[F.lit(label) for label in FOOD_LABELS])


def food_labels(labels: Column | str) -> Column:
    """Sorted subset of a label set that are food labels (NULL for NULL)."""
    return F.array_sort(F.array_intersect(_col(labels), _food_array()))


def has_food_label(labels: Column | str) -> Column:
    """True when a label set shares at least one exact label with the food list."""
    return F.coalesce(F.arrays_overlap(_col(labels), _food_array()), F.lit(False))
