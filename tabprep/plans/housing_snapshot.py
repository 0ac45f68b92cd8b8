"""The housing snapshot: one wide row per parcel and latest sale record.

Sale records (``predictions_2017``) are delivered more than once; a record is
its ``id``.  For every parcel the latest non-null sale date is found and every
record on that date is kept (ties are all kept).  Those records are joined to
the parcel table, the seven lookup descriptions are attached, rows without
coordinates are dropped, and parcels whose latest sale is after the cut-off
drop out entirely (the cut-off applies after the latest date is found).

Plan shape: the latest date per parcel is an aggregate that combines
map-side, so a parcel holding a large share of all sales never lands whole
in one task; the records are then semi-joined on ``(parcelid, date)`` and
de-duplicated by id before they meet the wide parcel rows; the lookups are
broadcast after a size check.  The result is written once as a table and
reused by every job built on it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabprep.functions.columns import qcol
from tabprep.operators.relational import group_max, join_lookups
from tabprep.session import written_table
from tabprep.sources.tables import LOOKUPS, PROPERTIES_SCHEMA, read_table, table_file

SALE_CUTOFF = dt.date(2017, 12, 31)

# Parcel columns renamed in the snapshot.
RENAMES = {
    "bedroomcnt": "bedrooms",
    "bathroomcnt": "bathrooms",
    "calculatedfinishedsquarefeet": "area",
    "taxvaluedollarcnt": "tax_value",
    "yearbuilt": "year_built",
}

RECORD_COLUMNS = ["id", "logerror", "transactiondate"]
DESCRIPTION_COLUMNS = [desc for _, _, desc in LOOKUPS]
SNAPSHOT_COLUMNS = [RENAMES.get(f.name, f.name) for f in PROPERTIES_SCHEMA.fields] + RECORD_COLUMNS + DESCRIPTION_COLUMNS

SNAPSHOT_SCHEMA = T.StructType(
    [T.StructField(RENAMES.get(f.name, f.name), f.dataType, True) for f in PROPERTIES_SCHEMA.fields]
    + [
        T.StructField("id", T.LongType(), True),
        T.StructField("logerror", T.DoubleType(), True),
        T.StructField("transactiondate", T.DateType(), True),
    ]
    + [T.StructField(d, T.StringType(), True) for d in DESCRIPTION_COLUMNS]
)

HOUSING_TABLES = ["properties_2017", "predictions_2017"] + [t for t, _, _ in LOOKUPS]


def sale_records(predictions: DataFrame) -> DataFrame:
    """Record columns of the sale feed (delivery time dropped)."""
    return predictions.select("id", "parcelid", "logerror", "transactiondate")


def latest_sale_records(predictions: DataFrame, cutoff: dt.date | None = None) -> DataFrame:
    """Every record on its parcel's latest sale date, each id once.

    With ``cutoff``, parcels whose latest date is after it are dropped (the
    latest date is found first, then compared).
    """
    recs = sale_records(predictions).where(F.col("transactiondate").isNotNull())
    latest = group_max(recs, "parcelid", "transactiondate")
    if cutoff is not None:
        latest = latest.where(F.col("transactiondate") <= F.lit(cutoff))
    return recs.join(latest, ["parcelid", "transactiondate"], "left_semi").dropDuplicates(["id"])


def snapshot_from_records(properties: DataFrame, records: DataFrame, lookups: list[tuple[DataFrame, str]]) -> DataFrame:
    """Join latest records to parcels with coordinates, attach lookups, rename."""
    parcels = properties.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    wide = parcels.join(records.select("parcelid", *RECORD_COLUMNS), "parcelid", "inner")
    wide = join_lookups(wide, lookups)
    return wide.select(*[qcol(c).alias(RENAMES.get(c, c)) for c in [f.name for f in PROPERTIES_SCHEMA.fields]],
                       *RECORD_COLUMNS, *DESCRIPTION_COLUMNS)


def read_lookups(spark: SparkSession, data_dir: str) -> list[tuple[DataFrame, str]]:
    return [(read_table(spark, data_dir, t), id_col) for t, id_col, _ in LOOKUPS]


def build_snapshot(spark: SparkSession, data_dir: str, predictions: DataFrame | None = None) -> DataFrame:
    """The snapshot as a lazy plan (not written)."""
    props = read_table(spark, data_dir, "properties_2017")
    preds = predictions if predictions is not None else read_table(spark, data_dir, "predictions_2017")
    return snapshot_from_records(props, latest_sale_records(preds, SALE_CUTOFF), read_lookups(spark, data_dir))


def housing_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """The snapshot table, built and written on first use and reused afterwards."""
    inputs = [table_file(data_dir, t) for t in HOUSING_TABLES]
    return written_table(spark, "housing_snapshot", inputs, lambda: build_snapshot(spark, data_dir), SNAPSHOT_SCHEMA)


def _snapshot_sql() -> str:
    props = ",\n       ".join(
        f"p.{f.name} AS {RENAMES[f.name]}" if f.name in RENAMES else f"p.{f.name}" for f in PROPERTIES_SCHEMA.fields
    )
    descs = ",\n       ".join(f"{t}.{d}" for t, _, d in LOOKUPS)
    joins = "\n".join(f"LEFT JOIN {t} ON {t}.{i} = p.{i}" for t, i, _ in LOOKUPS)
    return f"""WITH recs AS (
  SELECT DISTINCT id, parcelid, logerror, transactiondate
  FROM predictions_2017 WHERE transactiondate IS NOT NULL
), latest AS (
  SELECT parcelid, max(transactiondate) AS transactiondate FROM recs GROUP BY parcelid
), kept AS (
  SELECT r.* FROM recs r JOIN latest l ON r.parcelid = l.parcelid AND r.transactiondate = l.transactiondate
  WHERE l.transactiondate <= DATE '{SALE_CUTOFF.isoformat()}'
)
SELECT {props},
       k.id, k.logerror, k.transactiondate,
       {descs}
FROM properties_2017 p
JOIN kept k ON k.parcelid = p.parcelid
{joins}
WHERE p.latitude IS NOT NULL AND p.longitude IS NOT NULL"""


# Reference SQL of the snapshot (DuckDB / ANSI), used as a CTE by the jobs built on it.
HOUSING_SNAPSHOT_SQL = _snapshot_sql()


def with_snapshot(sql_body: str) -> str:
    """Prefix a query over ``snapshot`` with the snapshot's definition."""
    return f"WITH snapshot AS (\n{HOUSING_SNAPSHOT_SQL}\n)\n{sql_body}"
