"""Reference SQL (DuckDB dialect) for the housing jobs, used by the tests to
check each job against an independent formulation over the same tables.

Jobs whose result needs a t or F distribution or a matrix solve have no
entry here; they are checked by unit tests instead.
"""

from __future__ import annotations

from tabprep.functions.split import hash_unit_sql
from tabprep.plans.housing_snapshot import HOUSING_SNAPSHOT_SQL, SNAPSHOT_SCHEMA, with_snapshot
from tabprep.sources.tables import LOOKUPS, PROPERTIES_SCHEMA, SOURCE_TABLES
from pyspark.sql import types as T

_SNAP_COLS = [f.name for f in SNAPSHOT_SCHEMA.fields]
_PROP_COLS = [f.name for f in PROPERTIES_SCHEMA.fields]


def _q(name: str) -> str:
    return '"' + name + '"'


def _missing(c: str) -> str:
    return f"(CASE WHEN {_q(c)} IS NULL THEN 1 ELSE 0 END)"


LATEST_TRANSACTIONS_SQL = """
WITH recs AS (
  SELECT DISTINCT id, parcelid, logerror, transactiondate FROM predictions_2017 WHERE transactiondate IS NOT NULL
), latest AS (SELECT parcelid, max(transactiondate) AS transactiondate FROM recs GROUP BY parcelid)
SELECT r.id, r.parcelid, r.logerror, r.transactiondate
FROM recs r JOIN latest l ON r.parcelid = l.parcelid AND r.transactiondate = l.transactiondate
"""

LAST_TRANSACTION_DATE_SQL = """
SELECT parcelid, max(transactiondate) AS last_transactiondate, count(DISTINCT id)::BIGINT AS n_sales
FROM predictions_2017 GROUP BY parcelid
"""

MISSING_BY_COLUMN_SQL = with_snapshot(
    "SELECT column_name, num_missing, 100.0 * num_missing / n AS percent_missing FROM (\n"
    + "\nUNION ALL\n".join(
        f"SELECT '{c}' AS column_name, sum({_missing(c)})::BIGINT AS num_missing, count(*) AS n FROM snapshot"
        for c in _SNAP_COLS)
    + "\n) ORDER BY percent_missing DESC, column_name"
)

MISSING_BY_ROW_SQL = with_snapshot(
    "SELECT id, (" + " + ".join(_missing(c) for c in _SNAP_COLS) + ")::INTEGER AS num_cols_missing,\n"
    f"  100.0 * (" + " + ".join(_missing(c) for c in _SNAP_COLS) + f") / {len(_SNAP_COLS)} AS percent_cols_missing\n"
    "FROM snapshot ORDER BY num_cols_missing DESC, id"
)

PARCEL_LOOKUP_SQL = with_snapshot("""
SELECT * FROM snapshot WHERE parcelid = (
  SELECT parcelid FROM predictions_2017 GROUP BY parcelid ORDER BY count(*) DESC, parcelid LIMIT 1)
""")

FIRST_PARCELS_SQL = "SELECT * FROM properties_2017 ORDER BY parcelid LIMIT 5"

TABLE_SHAPES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, count(*)::BIGINT AS n_rows, "
    f"(SELECT count(*) FROM (DESCRIBE {t}))::INTEGER AS n_columns FROM {t}" for t in SOURCE_TABLES)


def _type_name(dt) -> str:
    return dt.simpleString()


PROPERTIES_COLUMN_INFO_SQL = "\nUNION ALL\n".join(
    f"SELECT {i + 1} AS position, '{f.name}' AS column_name, '{_type_name(f.dataType)}' AS data_type, "
    f"count({_q(f.name)})::BIGINT AS non_null FROM properties_2017"
    for i, f in enumerate(PROPERTIES_SCHEMA.fields))


def _describe_sql(table: str, cols: list[str]) -> str:
    return "\nUNION ALL\n".join(
        f"SELECT '{c}' AS column_name, count({_q(c)})::BIGINT AS count, avg({_q(c)}::DOUBLE) AS mean,"
        f" stddev_samp({_q(c)}::DOUBLE) AS std, min({_q(c)})::DOUBLE AS min,"
        f" quantile_cont({_q(c)}::DOUBLE, 0.25) AS q25, quantile_cont({_q(c)}::DOUBLE, 0.5) AS q50,"
        f" quantile_cont({_q(c)}::DOUBLE, 0.75) AS q75, max({_q(c)})::DOUBLE AS max FROM {table}"
        for c in cols)


PROPERTIES_DESCRIBE_SQL = _describe_sql(
    "properties_2017",
    [f.name for f in PROPERTIES_SCHEMA.fields if f.name != "parcelid" and isinstance(f.dataType, T.NumericType)])

_TEXT_SNAP = [f.name for f in SNAPSHOT_SCHEMA.fields if isinstance(f.dataType, T.StringType)]

SNAPSHOT_VALUE_COUNTS_SQL = with_snapshot("\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, {_q(c)} AS value, count(*)::BIGINT AS n FROM snapshot WHERE {_q(c)} IS NOT NULL GROUP BY {_q(c)}"
    for c in _TEXT_SNAP))

TAX_VALUE_BINNED_COUNTS_SQL = with_snapshot("""
, r AS (SELECT min(tax_value) AS lo, max(tax_value) AS hi FROM snapshot)
, e AS (
  SELECT i AS bin,
    CASE WHEN hi = lo THEN (lo - (CASE WHEN lo = 0 THEN 0.001 ELSE 0.001 * abs(lo) END))
           + (i - 1) * ((lo + (CASE WHEN lo = 0 THEN 0.001 ELSE 0.001 * abs(lo) END)) - (lo - (CASE WHEN lo = 0 THEN 0.001 ELSE 0.001 * abs(lo) END))) / 10
         WHEN i = 1 THEN lo - 0.001 * (hi - lo)
         ELSE lo + (i - 1) * (hi - lo) / 10 END AS lower,
    CASE WHEN hi = lo AND i = 10 THEN lo + (CASE WHEN lo = 0 THEN 0.001 ELSE 0.001 * abs(lo) END)
         WHEN hi = lo THEN (lo - (CASE WHEN lo = 0 THEN 0.001 ELSE 0.001 * abs(lo) END))
           + i * ((lo + (CASE WHEN lo = 0 THEN 0.001 ELSE 0.001 * abs(lo) END)) - (lo - (CASE WHEN lo = 0 THEN 0.001 ELSE 0.001 * abs(lo) END))) / 10
         WHEN i = 10 THEN hi
         ELSE lo + i * (hi - lo) / 10 END AS upper
  FROM r, range(1, 11) t(i) WHERE lo IS NOT NULL
)
SELECT e.bin::INTEGER AS bin, e.lower, e.upper,
  (SELECT count(*) FROM snapshot s WHERE s.tax_value > e.lower AND s.tax_value <= e.upper)::BIGINT AS n
FROM e ORDER BY bin""".replace("WITH snapshot AS", "WITH snapshot AS"))

DISTINCT_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(DISTINCT {_q(c)})::BIGINT AS n_distinct FROM properties_2017" for c in _PROP_COLS)

DISTINCT_LANDUSE_CODES_SQL = "SELECT DISTINCT propertycountylandusecode FROM properties_2017"

_CORE = ["bedrooms", "bathrooms", "area", "tax_value", "taxamount", "logerror"]

HOUSING_QUARTILES_SQL = with_snapshot("\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, quantile_cont({c}, 0.25) AS q25, quantile_cont({c}, 0.5) AS q50,"
    f" quantile_cont({c}, 0.75) AS q75 FROM snapshot" for c in _CORE))

RESENT_PREDICTION_IDS_SQL = """
WITH d AS (SELECT id, count(*) AS k FROM (SELECT DISTINCT * FROM predictions_2017) GROUP BY id)
SELECT p.id, count(*)::BIGINT AS deliveries, (count(*) - any_value(d.k))::BIGINT AS exact_copies,
       min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at
FROM predictions_2017 p JOIN d USING (id) GROUP BY p.id HAVING count(*) > 1
"""

PREDICTIONS_DEDUP_SQL = "SELECT DISTINCT * FROM predictions_2017"

DROP_SPARSE_ROWS_SQL = (
    "SELECT * FROM properties_2017 WHERE ("
    + " + ".join(f"(CASE WHEN {_q(c)} IS NULL THEN 0 ELSE 1 END)" for c in _PROP_COLS)
    + f") >= {round(0.75 * len(_PROP_COLS))}")

LOOKUP_COVERAGE_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{i}' AS id_column, count(p.{i})::BIGINT AS n_with_id, count(l.{i})::BIGINT AS n_matched,
  (count(p.{i}) - count(l.{i}))::BIGINT AS n_unmatched,
  coalesce(list(DISTINCT p.{i} ORDER BY p.{i}) FILTER (WHERE p.{i} IS NOT NULL AND l.{i} IS NULL), []::BIGINT[]) AS unmatched_ids
FROM properties_2017 p LEFT JOIN {t} l ON l.{i} = p.{i}""" for t, i, _ in LOOKUPS)

SNAPSHOT_TIES_REPORT_SQL = with_snapshot(
    "SELECT parcelid, count(*)::BIGINT AS n_rows, max(transactiondate) AS transactiondate FROM snapshot "
    "GROUP BY parcelid HAVING count(*) > 1")

COUNTY_VALUE_PROFILE_SQL = with_snapshot("""
SELECT fips, count(*)::BIGINT AS n_rows, count(DISTINCT parcelid)::BIGINT AS n_parcels,
  quantile_cont(tax_value, 0.5) AS median_tax_value,
  quantile_cont(CASE WHEN area > 0 THEN tax_value / area END, 0.5) AS median_value_per_sqft,
  avg(logerror) AS mean_logerror
FROM snapshot GROUP BY fips""")

MONTHLY_LOGERROR_PROFILE_SQL = """
WITH recs AS (SELECT DISTINCT id, parcelid, logerror, transactiondate FROM predictions_2017 WHERE transactiondate IS NOT NULL)
SELECT date_trunc('month', transactiondate)::DATE AS month, count(*)::BIGINT AS n_sales,
  count(DISTINCT parcelid)::BIGINT AS n_parcels, avg(logerror) AS mean_logerror,
  quantile_cont(logerror, 0.25) AS q25, quantile_cont(logerror, 0.5) AS median, quantile_cont(logerror, 0.75) AS q75
FROM recs GROUP BY 1"""

LANDUSE_MISSINGNESS_SQL = with_snapshot("\nUNION ALL\n".join(
    f"SELECT propertylandusedesc, '{c}' AS column_name, count(*)::BIGINT AS n_rows, sum({_missing(c)})::BIGINT AS num_missing,"
    f" 100.0 * sum({_missing(c)}) / count(*) AS percent_missing FROM snapshot GROUP BY propertylandusedesc"
    for c in _SNAP_COLS))

COUNTY_OUTLIER_SHARE_SQL = with_snapshot("""
, s AS (SELECT fips, tax_value FROM snapshot WHERE tax_value IS NOT NULL AND fips IS NOT NULL)
, f AS (SELECT fips, quantile_cont(tax_value, 0.75) + 1.5 * (quantile_cont(tax_value, 0.75) - quantile_cont(tax_value, 0.25)) AS u
        FROM s GROUP BY fips)
SELECT s.fips, count(*)::BIGINT AS n, any_value(f.u) AS upper_fence,
  count(*) FILTER (WHERE s.tax_value > f.u)::BIGINT AS n_above,
  count(*) FILTER (WHERE s.tax_value > f.u) / count(*) AS share_above,
  coalesce(max(s.tax_value - f.u) FILTER (WHERE s.tax_value > f.u), 0.0) AS max_excess
FROM s JOIN f USING (fips) GROUP BY s.fips""")

YEAR_BUILT_DECADE_PROFILE_SQL = with_snapshot("""
SELECT (10 * floor(year_built / 10))::INTEGER AS decade, count(*)::BIGINT AS n_rows,
  quantile_cont(area, 0.5) AS median_area, quantile_cont(tax_value, 0.5) AS median_tax_value
FROM snapshot GROUP BY 1""")


def _outlier_chain(src: str, cols: list[str], k: float = 1.5) -> str:
    """CTEs s0..sN: sequential strict IQR filters, one column at a time."""
    parts = [f"s0 AS (SELECT * FROM {src})"]
    for i, c in enumerate(cols):
        parts.append(
            f"f{i} AS (SELECT quantile_cont({c}, 0.25) AS q1, quantile_cont({c}, 0.75) AS q3 FROM s{i})")
        parts.append(
            f"s{i + 1} AS (SELECT s{i}.* FROM s{i}, f{i} WHERE {c} > q1 - {k} * (q3 - q1) AND {c} < q3 + {k} * (q3 - q1))")
    return ",\n".join(parts)


_SPLIT = ("CASE WHEN {u} < 0.2 THEN 'test' WHEN {u} < 0.44 THEN 'validate' ELSE 'train' END")

HOUSING_PREPARED_SPLITS_SQL = (
    "WITH snapshot AS (\n" + HOUSING_SNAPSHOT_SQL + "\n),\n" + _outlier_chain("snapshot", ["bedrooms", "bathrooms", "area", "tax_value"])
    + f",\nsp AS (SELECT *, {_SPLIT.format(u=hash_unit_sql('id', 123))} AS split FROM s4)"
    + ",\nm AS (SELECT quantile_cont(year_built, 0.5) AS med FROM sp WHERE split = 'train')\n"
    + "SELECT " + ", ".join(("coalesce(year_built, m.med) AS year_built" if c == "year_built" else c) for c in _SNAP_COLS)
    + ", split FROM sp, m")

HOUSING_SCALED_SPLITS_SQL = (
    "WITH p AS (\n" + HOUSING_PREPARED_SPLITS_SQL + "\n),\n"
    "r AS (SELECT min(bathrooms) AS b0, max(bathrooms) AS b1, min(tax_value) AS t0, max(tax_value) AS t1 FROM p WHERE split = 'train')\n"
    "SELECT id, split, (bathrooms - b0) / (CASE WHEN b1 = b0 THEN 1 ELSE b1 - b0 END) AS bathrooms,\n"
    "  (tax_value - t0) / (CASE WHEN t1 = t0 THEN 1 ELSE t1 - t0 END) AS tax_value FROM p, r")

STREAM_PREDICTIONS_DEDUP_SQL = """
SELECT id, any_value(parcelid) AS parcelid, any_value(logerror) AS logerror, any_value(transactiondate) AS transactiondate,
  min(loaded_at) AS first_loaded_at FROM predictions_2017 GROUP BY id"""

STREAM_MONTHLY_TRANSACTION_COUNTS_SQL = """
WITH recs AS (SELECT DISTINCT id, parcelid, logerror, transactiondate FROM predictions_2017 WHERE transactiondate IS NOT NULL)
SELECT date_trunc('month', transactiondate)::DATE AS month, count(*)::BIGINT AS n_sales,
  count(DISTINCT parcelid)::BIGINT AS n_parcels, avg(logerror) AS mean_logerror FROM recs GROUP BY 1"""


# Columns the missing-value thresholds keep on the housing tables; the jobs
# decide them from the data, these lists state the expected outcome.
CLEAN_COLUMNS = [
    "parcelid", "bathrooms", "bedrooms", "buildingqualitytypeid", "calculatedbathnbr", "area", "finishedsquarefeet12",
    "fips", "fullbathcnt", "heatingorsystemtypeid", "latitude", "longitude", "lotsizesquarefeet",
    "propertycountylandusecode", "propertylandusetypeid", "propertyzoningdesc", "rawcensustractandblock",
    "regionidcity", "regionidcounty", "regionidzip", "roomcnt", "unitcnt", "year_built",
    "structuretaxvaluedollarcnt", "tax_value", "assessmentyear", "landtaxvaluedollarcnt", "taxamount",
    "censustractandblock", "id", "logerror", "transactiondate", "heatingorsystemdesc", "propertylandusedesc",
]
SPARSE_KEPT_PROPERTIES = [
    "parcelid", "bathroomcnt", "bedroomcnt", "buildingqualitytypeid", "calculatedbathnbr",
    "calculatedfinishedsquarefeet", "finishedsquarefeet12", "fips", "fullbathcnt", "heatingorsystemtypeid",
    "latitude", "longitude", "lotsizesquarefeet", "propertycountylandusecode", "propertylandusetypeid",
    "propertyzoningdesc", "rawcensustractandblock", "regionidcity", "regionidcounty", "regionidzip", "roomcnt",
    "unitcnt", "yearbuilt", "structuretaxvaluedollarcnt", "taxvaluedollarcnt", "assessmentyear",
    "landtaxvaluedollarcnt", "taxamount", "censustractandblock",
]


def _filled(cols: list[str]) -> str:
    return " + ".join(f"(CASE WHEN {_q(c)} IS NULL THEN 0 ELSE 1 END)" for c in cols)


DROP_SPARSE_COLUMNS_SQL = "SELECT " + ", ".join(SPARSE_KEPT_PROPERTIES) + " FROM properties_2017"

HOUSING_CLEAN_DEDUP_SQL = with_snapshot(
    "SELECT DISTINCT " + ", ".join(CLEAN_COLUMNS) + " FROM snapshot WHERE ("
    + _filled(CLEAN_COLUMNS) + f") >= {round(0.5 * len(CLEAN_COLUMNS))}")

_EXPLORE_BODY = (
    "SELECT " + ", ".join(CLEAN_COLUMNS) + " FROM snapshot WHERE (" + _filled(CLEAN_COLUMNS)
    + f") >= {round(0.75 * len(CLEAN_COLUMNS))} AND " + " AND ".join(f"{c} IS NOT NULL" for c in CLEAN_COLUMNS))

HOUSING_EXPLORE_CLEANUP_SQL = with_snapshot(_EXPLORE_BODY)

_HIST_COLUMNS = [c for c in CLEAN_COLUMNS if c not in ("id", "parcelid", "fips", "year_built")
                 and isinstance(SNAPSHOT_SCHEMA[c].dataType, T.NumericType)]


def _hist_sql(cols: list[str], bins: int) -> str:
    parts = []
    for c in cols:
        a = f"(CASE WHEN hi = lo THEN lo - 0.5 ELSE lo END)"
        b = f"(CASE WHEN hi = lo THEN lo + 0.5 ELSE hi END)"
        parts.append(f"""SELECT '{c}' AS column_name, i::INTEGER AS bin, {a} + (i - 1) * ({b} - {a}) / {bins} AS lower,
  CASE WHEN i = {bins} THEN {b} ELSE {a} + i * ({b} - {a}) / {bins} END AS upper,
  (SELECT count(*) FROM e WHERE e.{c} >= {a} + (i - 1) * ({b} - {a}) / {bins}
     AND (e.{c} < {a} + i * ({b} - {a}) / {bins} OR (i = {bins} AND e.{c} <= {b})))::BIGINT AS n
FROM (SELECT min({c})::DOUBLE AS lo, max({c})::DOUBLE AS hi FROM e), range(1, {bins + 1}) t(i) WHERE lo IS NOT NULL""")
    return "\nUNION ALL\n".join(parts)


HOUSING_HISTOGRAMS_SQL = (
    "WITH snapshot AS (\n" + HOUSING_SNAPSHOT_SQL + "\n), e AS (\n" + _EXPLORE_BODY + "\n)\n" + _hist_sql(_HIST_COLUMNS, 5))


def _box_columns_sql(cols: list[str]) -> str:
    parts = []
    for c in cols:
        parts.append(f"""SELECT '{c}' AS column_name, count({c})::BIGINT AS n, any_value(q1) AS q1, any_value(med) AS median,
  any_value(q3) AS q3, min({c}) FILTER (WHERE {c} >= q1 - 1.5 * (q3 - q1))::DOUBLE AS lower_whisker,
  max({c}) FILTER (WHERE {c} <= q3 + 1.5 * (q3 - q1))::DOUBLE AS upper_whisker,
  count(*) FILTER (WHERE {c} < q1 - 1.5 * (q3 - q1))::BIGINT AS n_low_outliers,
  count(*) FILTER (WHERE {c} > q3 + 1.5 * (q3 - q1))::BIGINT AS n_high_outliers
FROM e, (SELECT quantile_cont({c}, 0.25) AS q1, quantile_cont({c}, 0.5) AS med, quantile_cont({c}, 0.75) AS q3 FROM e) q
WHERE {c} IS NOT NULL""")
    return "\nUNION ALL\n".join(parts)


HOUSING_BOX_STATS_SQL = (
    "WITH snapshot AS (\n" + HOUSING_SNAPSHOT_SQL + "\n), e AS (\n" + _EXPLORE_BODY + "\n)\n"
    + _box_columns_sql(["bedrooms", "bathrooms", "area", "tax_value", "taxamount"]))
