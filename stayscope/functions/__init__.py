"""Column expressions shared by the jobs. All are built-in Spark functions,
so they run inside whole-stage code generation; none is a Python UDF."""

from stayscope.functions.categories import FOOD_LABELS, food_labels, has_food_label, label_set
from stayscope.functions.geo import EARTH_RADIUS_KM, NEIGHBOURHOOD_KM, haversine_km
from stayscope.functions.money import money_status, parse_money

__all__ = [
    "EARTH_RADIUS_KM",
    "FOOD_LABELS",
    "NEIGHBOURHOOD_KM",
    "food_labels",
    "has_food_label",
    "haversine_km",
    "label_set",
    "money_status",
    "parse_money",
]
