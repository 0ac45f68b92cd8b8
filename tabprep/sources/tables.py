"""Declared schemas of the source tables and a reader that applies them.

Declaring the schema skips inference and fixes the types the jobs rely on,
so a file written with a wider or narrower type fails loudly at read time
instead of changing results downstream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

L, D, I, S = T.LongType(), T.DoubleType(), T.IntegerType(), T.StringType()


def _schema(spec: str) -> T.StructType:
    types = {"bigint": L, "double": D, "int": I, "string": S, "date": T.DateType(), "timestamp_ntz": T.TimestampNTZType()}
    fields = []
    for part in spec.split(","):
        name, typ = part.split()
        fields.append(T.StructField(name, types[typ], True))
    return T.StructType(fields)


# Lookup tables joined to the parcel table: (table, id column, description column).
LOOKUPS = [
    ("airconditioningtype", "airconditioningtypeid", "airconditioningdesc"),
    ("architecturalstyletype", "architecturalstyletypeid", "architecturalstyledesc"),
    ("buildingclasstype", "buildingclasstypeid", "buildingclassdesc"),
    ("heatingorsystemtype", "heatingorsystemtypeid", "heatingorsystemdesc"),
    ("propertylandusetype", "propertylandusetypeid", "propertylandusedesc"),
    ("storytype", "storytypeid", "storydesc"),
    ("typeconstructiontype", "typeconstructiontypeid", "typeconstructiondesc"),
]

PROPERTIES_SCHEMA = _schema(
    "parcelid bigint, airconditioningtypeid bigint, architecturalstyletypeid bigint, basementsqft double,"
    " bathroomcnt double, bedroomcnt double, buildingclasstypeid bigint, buildingqualitytypeid double,"
    " calculatedbathnbr double, calculatedfinishedsquarefeet double, finishedsquarefeet12 double, fips int,"
    " fireplacecnt double, fullbathcnt double, garagecarcnt double, garagetotalsqft double, hashottuborspa double,"
    " heatingorsystemtypeid bigint, latitude double, longitude double, lotsizesquarefeet double, poolcnt double,"
    " propertycountylandusecode string, propertylandusetypeid bigint, propertyzoningdesc string,"
    " rawcensustractandblock double, regionidcity double, regionidcounty double, regionidzip double, roomcnt double,"
    " storytypeid bigint, threequarterbathnbr double, typeconstructiontypeid bigint, unitcnt double,"
    " yardbuildingsqft17 double, yearbuilt double, numberofstories double, structuretaxvaluedollarcnt double,"
    " taxvaluedollarcnt double, assessmentyear double, landtaxvaluedollarcnt double, taxamount double,"
    " taxdelinquencyflag string, taxdelinquencyyear double, censustractandblock double"
)

PREDICTIONS_SCHEMA = _schema(
    "id bigint, parcelid bigint, logerror double, transactiondate date, loaded_at timestamp_ntz"
)

# Changes of parcels: when each took effect, whether it struck the parcel off, and the parcel's whole new record.
PARCEL_UPDATES_SCHEMA = T.StructType([
    T.StructField("update_id", L), T.StructField("changed_at", T.TimestampNTZType()), T.StructField("removed", T.BooleanType()),
    *PROPERTIES_SCHEMA.fields,
])

SCHEMAS: dict[str, T.StructType] = {
    "properties_2017": PROPERTIES_SCHEMA,
    "predictions_2017": PREDICTIONS_SCHEMA,
    "parcel_updates": PARCEL_UPDATES_SCHEMA,
    "mall_customers": _schema("customer_id bigint, gender string, age int, annual_income int, spending_score int"),
    "passengers": _schema(
        "passenger_id bigint, survived int, pclass int, sex string, age double, sibsp int, parch int,"
        " fare double, embarked string, class string, deck string, embark_town string, alone int"
    ),
    "iris": _schema(
        "flower_id bigint, sepal_length double, sepal_width double, petal_length double, petal_width double,"
        " species string"
    ),
}
for _t, _id, _desc in LOOKUPS:
    SCHEMAS[_t] = _schema(f"{_id} bigint, {_desc} string")

# The twelve source tables, in the order reports list them.
SOURCE_TABLES = ["properties_2017", "predictions_2017"] + [t for t, _, _ in LOOKUPS] + [
    "mall_customers", "passengers", "iris",
]


def table_file(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` with its declared schema when one is known."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_file(data_dir, name))
