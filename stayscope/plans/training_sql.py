"""Reference SQL (DuckDB dialect) for the model inputs and profiles."""

from __future__ import annotations

from stayscope.plans.features_sql import COMPLETE_FEATURES_CTE
from stayscope.plans.profile import PROFILE_FEATURES
from stayscope.plans.scoring import MODEL_NAMES, REQUEST_FEATURE_COLUMNS
from stayscope.plans.scoring_sql import REQUEST_FEATURES_SQL
from stayscope.plans.training import FEATURE_DIVISORS, FEATURE_ORDER

_EXAMPLES = f"{COMPLETE_FEATURES_CTE}, ex AS (SELECT * FROM cf WHERE price < 1000)"

# training_examples: complete rows under 1,000, features divided by their fixed maxima.
TRAINING_EXAMPLES_SQL = (
    f"WITH {_EXAMPLES} SELECT id, price AS label, "
    + ", ".join(f"{name} / {divisor} AS f{i}"
                for i, (name, divisor) in enumerate(zip(FEATURE_ORDER, FEATURE_DIVISORS)))
    + " FROM ex")

# train_test_split: 80/20 parts by the MD5 hash of '11:<id>'.
TRAIN_TEST_SPLIT_SQL = (
    f"WITH {_EXAMPLES} SELECT id, CASE WHEN substr(md5('11:' || CAST(id AS VARCHAR)), 1, 8) "
    "< 'cccccccd' THEN 'train' ELSE 'test' END AS part FROM ex")

# feature_profile: maximum, distinct values and rows per feature.
FEATURE_PROFILE_SQL = (
    f"WITH {_EXAMPLES} "
    + " UNION ALL ".join(
        f"SELECT '{name}' AS feature, CAST(max({name}) AS DOUBLE) AS max_value, "
        f"CAST(count(DISTINCT {name}) AS BIGINT) AS distinct_values, "
        f"CAST(count(*) AS BIGINT) AS rows FROM ex" for name in PROFILE_FEATURES))

# request_feature_drift: per model input, its range in training and the requests outside it.
REQUEST_FEATURE_DRIFT_SQL = (
    f"WITH t AS MATERIALIZED (WITH {_EXAMPLES} SELECT * FROM ex), "
    f"r AS MATERIALIZED ({REQUEST_FEATURES_SQL}) "
    + " UNION ALL ".join(
        f"SELECT '{name}' AS feature, lo AS training_min, hi AS training_max, mid AS training_mean, "
        f"count({name}) AS requests, avg({name}) AS request_mean, "
        f"count(*) FILTER (WHERE {name} < lo OR {name} > hi) AS outside "
        f"FROM (SELECT CAST(min({trained}) AS DOUBLE) AS lo, CAST(max({trained}) AS DOUBLE) AS hi, "
        f"avg({trained}) AS mid FROM t) LEFT JOIN r ON true GROUP BY lo, hi, mid"
        for name, trained in ((n, MODEL_NAMES.get(n, n)) for n in REQUEST_FEATURE_COLUMNS[1:])))
