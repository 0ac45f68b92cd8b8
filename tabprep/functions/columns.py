"""Column naming, typing and role helpers.

Names may contain dots or spaces, so every reference goes through ``qcol``,
which quotes the name instead of letting Spark read it as a nested field.
Missing values are SQL NULL; floating NaN is treated as missing too.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

ROLE = "role"
KEY = "key"
CATEGORICAL = "categorical"


def qname(name: str) -> str:
    """Backtick-quoted column name, safe for dots, spaces and backticks."""
    return "`" + name.replace("`", "``") + "`"


def qcol(name: str) -> Column:
    """Column reference by exact name."""
    return F.col(qname(name))


def is_numeric(dt: T.DataType) -> bool:
    """Integer or floating (or decimal) type; booleans and strings are not numbers."""
    return isinstance(dt, T.NumericType)


def is_floating(dt: T.DataType) -> bool:
    return isinstance(dt, (T.FloatType, T.DoubleType))


def field_role(df: DataFrame, name: str) -> str | None:
    return df.schema[name].metadata.get(ROLE)


def numeric_columns(df: DataFrame, exclude: Iterable[str] = (), include_categorical: bool = True) -> list[str]:
    """Numeric columns in schema order, without key columns and ``exclude``."""
    skip = set(exclude)
    out = []
    for f in df.schema.fields:
        if f.name in skip or not is_numeric(f.dataType):
            continue
        role = f.metadata.get(ROLE)
        if role == KEY or (role == CATEGORICAL and not include_categorical):
            continue
        out.append(f.name)
    return out


def string_columns(df: DataFrame, exclude: Iterable[str] = ()) -> list[str]:
    skip = set(exclude)
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType) and f.name not in skip]


def category_columns(df: DataFrame, exclude: Iterable[str] = ()) -> list[str]:
    """Columns whose values are names: text, and whatever is tagged categorical."""
    text = string_columns(df, exclude)
    return [c for c in df.columns if c in text or (field_role(df, c) == CATEGORICAL and c not in set(exclude))]


def value(df: DataFrame, name: str) -> Column:
    """The column as DOUBLE with NaN turned into NULL (missing)."""
    c = qcol(name)
    if is_floating(df.schema[name].dataType):
        c = F.nanvl(c, F.lit(None).cast("double"))
    return c.cast("double")


def with_role(df: DataFrame, columns: Iterable[str], role: str) -> DataFrame:
    """Tag columns with a role (``key`` or ``categorical``) kept in field metadata."""
    for c in columns:
        md = dict(df.schema[c].metadata)
        md[ROLE] = role
        df = df.withMetadata(c, md)
    return df


def mark_categorical(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Values stay as they are; later operators treat these columns as categories."""
    return with_role(df, columns, CATEGORICAL)


def set_key(df: DataFrame, column: str) -> DataFrame:
    """Make ``column`` the row identity; profiles and features leave it out."""
    return with_role(df, [column], KEY)


def select_columns(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    return df.select(*[qcol(c) for c in columns])


def rename_columns(df: DataFrame, mapping: dict[str, str]) -> DataFrame:
    """Rename by mapping; names not in the table are ignored."""
    present = {k: v for k, v in mapping.items() if k in df.columns}
    return df.withColumnsRenamed(present) if present else df


def normalize_column_names(df: DataFrame) -> DataFrame:
    """Lower-case names and replace dots with underscores; collisions raise."""
    names = [c.lower().replace(".", "_") for c in df.columns]
    if len(set(names)) != len(names):
        raise ValueError(f"normalised column names collide: {names}")
    return df.toDF(*names)


def remove_columns(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Drop columns; an unknown name raises instead of being ignored."""
    cols = list(columns)
    missing = [c for c in cols if c not in df.columns]
    if missing:
        raise KeyError(f"columns not in table: {missing}")
    return df.drop(*cols)


def unpivot_values(df: DataFrame, columns: list[str], by: Iterable[str] = (), name: str = "column_name") -> DataFrame:
    """Long form ``(by..., column_name, value double)`` of numeric columns.

    A narrow projection (Expand): one output row per input row and column.
    NaN becomes NULL.
    """
    by = list(by)
    if set(by) & set(columns) or name in columns or "value" in columns:
        tmp = [f"__v{i}" for i in range(len(columns))]
        wide = df.select(*[qcol(b) for b in by], *[value(df, c).alias(t) for c, t in zip(columns, tmp)])
        long = wide.unpivot([qcol(b) for b in by], tmp, "__name", "value")
        names = F.create_map(*[x for c, t in zip(columns, tmp) for x in (F.lit(t), F.lit(c))])
        return long.select(*[qcol(b) for b in by], names[F.col("__name")].alias(name), "value")
    wide = df.select(*[qcol(b) for b in by], *[value(df, c).alias(c) for c in columns])
    return wide.unpivot([qcol(b) for b in by], [qcol(c) for c in columns], name, "value")


def join_null_safe(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Equi-join on ``keys`` where NULL matches NULL (NULL keys form a group).

    The right side's key columns are dropped, as with a USING join.
    """
    tmp = [f"__key{i}" for i in range(len(keys))]
    r = right.select(*[qcol(k).alias(t) for k, t in zip(keys, tmp)], *[qcol(c) for c in right.columns if c not in keys])
    cond = [qcol(k).eqNullSafe(F.col(t)) for k, t in zip(keys, tmp)]
    return left.join(r, cond, how).drop(*tmp)
