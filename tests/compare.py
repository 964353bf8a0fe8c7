"""Order-free comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TS_FORMAT = "%Y-%m-%d %H:%M:%S.%f"


def spark_rows(df: DataFrame) -> pd.DataFrame:
    cols = []
    for f in df.schema.fields:
        if f.dataType.typeName() in ("timestamp", "timestamp_ntz"):
            cols.append(F.date_format(F.col(f.name), "yyyy-MM-dd HH:mm:ss.SSSSSS").alias(f.name))
        else:
            cols.append(F.col(f"`{f.name}`"))
    return pd.DataFrame([r.asDict() for r in df.select(*cols).collect()], columns=df.columns)


def duck_rows(con, sql: str) -> pd.DataFrame:
    rel = con.sql(sql)
    out = pd.DataFrame(rel.fetchall(), columns=rel.columns)
    for c in out.columns:
        if len(out) and any(hasattr(v, "tzinfo") and hasattr(v, "hour") for v in out[c].dropna()):
            out[c] = [
                None if v is None else pd.Timestamp(v).tz_convert("UTC").strftime(TS_FORMAT)
                if pd.Timestamp(v).tzinfo else pd.Timestamp(v).strftime(TS_FORMAT)
                for v in out[c]
            ]
    return out


def _norm(v):
    if v is None:
        return ("", None)
    if isinstance(v, float):
        if math.isnan(v):
            return ("f", "nan")
        return ("f", round(v, 6))
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, int):
        return ("f", float(v))
    if isinstance(v, (bytes, bytearray)):
        return ("s", bytes(v).decode("utf-8", "replace"))
    if isinstance(v, (list, tuple)):
        return ("l", tuple(_norm(x) for x in v))
    return ("s", str(v))


def as_multiset(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    rows = [tuple(_norm(v) for v in row) for row in df[columns].itertuples(index=False, name=None)]
    return sorted(rows, key=repr)


def assert_same(spark_df: DataFrame, con, sql: str) -> None:
    got = spark_rows(spark_df)
    want = duck_rows(con, sql)
    assert list(got.columns) == list(want.columns), (list(got.columns), list(want.columns))
    a, b = as_multiset(got, list(got.columns)), as_multiset(want, list(want.columns))
    if a != b:
        missing = [r for r in b if r not in a][:5]
        extra = [r for r in a if r not in b][:5]
        raise AssertionError(
            f"rows differ: spark {len(a)} vs sql {len(b)}\nmissing from spark: {missing}\nextra in spark: {extra}"
        )
