"""Reference SQL (DuckDB dialect) for the passenger and flower jobs, used by the tests."""

from __future__ import annotations

from tabprep.plans.mall_sql import _box_sql
from tabprep.sources.tables import SCHEMAS

_P = [f.name for f in SCHEMAS["passengers"].fields]
_NUM = ["survived", "pclass", "age", "sibsp", "parch", "fare", "alone"]


def _miss(c):
    return f"(CASE WHEN {c} IS NULL THEN 1 ELSE 0 END)"


PASSENGERS_MISSING_BY_COLUMN_SQL = (
    "SELECT column_name, num_rows_missing, 100.0 * num_rows_missing / n AS percent_rows_missing FROM (\n"
    + "\nUNION ALL\n".join(f"SELECT '{c}' AS column_name, sum({_miss(c)})::BIGINT AS num_rows_missing, count(*) AS n FROM passengers" for c in _P)
    + ") ORDER BY percent_rows_missing DESC, column_name")

PASSENGERS_MISSING_BY_ROW_SQL = (
    "SELECT passenger_id, (" + " + ".join(_miss(c) for c in _P) + ")::INTEGER AS num_cols_missing, 100.0 * ("
    + " + ".join(_miss(c) for c in _P) + f") / {len(_P)} AS percent_cols_missing FROM passengers"
    " ORDER BY num_cols_missing DESC, passenger_id")

PASSENGERS_DESCRIBE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count({c})::BIGINT AS count, avg({c}::DOUBLE) AS mean, stddev_samp({c}::DOUBLE) AS std,"
    f" min({c})::DOUBLE AS min, quantile_cont({c}::DOUBLE, 0.25) AS q25, quantile_cont({c}::DOUBLE, 0.5) AS q50,"
    f" quantile_cont({c}::DOUBLE, 0.75) AS q75, max({c})::DOUBLE AS max FROM passengers" for c in _NUM)

FARE_BOX_BY_CLASS_SQL = _box_sql("SELECT pclass, fare FROM passengers WHERE fare IS NOT NULL", "pclass", "fare", "pclass")

SURVIVAL_BY_CLASS_AND_SEX_SQL = """
SELECT pclass, sex, count(*)::BIGINT AS n, count(*) FILTER (WHERE survived = 1)::BIGINT AS n_survived,
  count(*) FILTER (WHERE survived = 1) / count(*) AS survival_rate, avg(age) AS mean_age, avg(fare) AS mean_fare
FROM passengers GROUP BY pclass, sex"""


def _upper_outliers_sql() -> str:
    fences = ", ".join(
        f"quantile_cont({c}::DOUBLE, 0.75) + 1.5 * (quantile_cont({c}::DOUBLE, 0.75) - quantile_cont({c}::DOUBLE, 0.25)) AS u_{c}"
        for c in _NUM)
    ex = ", ".join(f"CASE WHEN {c} IS NULL THEN NULL ELSE greatest({c} - u_{c}, 0) END AS {c}" for c in _NUM)
    parts = [
        f"SELECT '{c}' AS column_name, count({c}) FILTER (WHERE {c} > 0)::BIGINT AS n_outliers,"
        f" avg({c}) FILTER (WHERE {c} > 0) AS mean, stddev_samp({c}) FILTER (WHERE {c} > 0) AS std,"
        f" min({c}) FILTER (WHERE {c} > 0) AS min, quantile_cont({c}, 0.25) FILTER (WHERE {c} > 0) AS q1,"
        f" quantile_cont({c}, 0.5) FILTER (WHERE {c} > 0) AS median, quantile_cont({c}, 0.75) FILTER (WHERE {c} > 0) AS q3,"
        f" max({c}) FILTER (WHERE {c} > 0) AS max FROM e" for c in _NUM]
    return f"WITH f AS (SELECT {fences} FROM passengers), e AS (SELECT {ex} FROM passengers, f)\n" + "\nUNION ALL\n".join(parts)


PASSENGERS_UPPER_OUTLIERS_SQL = _upper_outliers_sql()

IRIS_SPECIES_PROFILE_SQL = "SELECT species, count(*)::BIGINT AS n_rows, " + ", ".join(
    f"avg({c}) AS {c}_mean, min({c}) AS {c}_min, max({c}) AS {c}_max"
    for c in ["sepal_length", "sepal_width", "petal_length", "petal_width"]) + " FROM iris WHERE species IS NOT NULL GROUP BY species"

# Columns the thresholds keep on the passenger table (the job decides them from the data).
PREPARED_COLUMNS = ["passenger_id", "survived", "pclass", "sex", "age", "sibsp", "parch", "fare", "embarked", "alone"]

PASSENGERS_DATA_PREP_SQL = (
    "SELECT " + ", ".join(PREPARED_COLUMNS) + " FROM passengers WHERE ("
    + " + ".join(f"(CASE WHEN {c} IS NULL THEN 0 ELSE 1 END)" for c in PREPARED_COLUMNS)
    + f") >= {round(0.75 * len(PREPARED_COLUMNS))}")
