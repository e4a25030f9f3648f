"""Shared test helpers: DuckDB over the landed tables and bag comparison."""

import collections
import datetime as dt

import duckdb

from warestar.specs import ENTITIES


def duck(raw_dir: str):
    con = duckdb.connect()
    for e in ENTITIES:
        con.execute(f"CREATE VIEW raw_{e} AS SELECT * FROM '{raw_dir}/raw_{e}.parquet'")
    con.execute(f"CREATE VIEW staged_lines AS SELECT * FROM '{raw_dir}/staged_lines.parquet'")
    con.execute(f"CREATE VIEW redelivered_lines AS SELECT * FROM '{raw_dir}/redelivered_lines.parquet'")
    con.execute("SET TimeZone = 'UTC'")
    return con


def _norm(v):
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def bag(rows):
    return collections.Counter(tuple(_norm(x) for x in r) for r in rows)


def assert_same_bag(spark_df, con, sql):
    got = bag(spark_df.collect())
    want = bag(con.execute(sql).fetchall())
    only_spark = list((got - want).items())[:5]
    only_duck = list((want - got).items())[:5]
    assert got == want, f"only in Spark: {only_spark}; only in DuckDB: {only_duck}"
