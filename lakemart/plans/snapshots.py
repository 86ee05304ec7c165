"""Raw snapshots compared with each other, and read together as one history."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, IntegralType

from lakemart.sources import lake as L
from lakemart.sources.lake import matching


def snapshot_changes(older: DataFrame, newer: DataFrame, key: str) -> DataFrame:
    """``key, change, changed_columns`` of every key whose rows differ.

    ``change`` is ``added``, ``removed`` or ``changed``; the names of changed
    columns are joined in table order. Values compare exactly, NULL equals NULL,
    and neither row order nor repeated rows matter. Columns are those of
    ``newer``; one that ``older`` lacks is NULL there. Rows are first compared
    by their hashes, so that only keys that differ are looked at column by column.
    """
    columns = [c for c in newer.columns if c != key]
    missing = [F.lit(None).cast(newer.schema[c].dataType).alias(c) for c in columns if c not in older.columns]
    older = older.select("*", *missing).select(key, *columns)
    both = older.withColumn("_new", F.lit(False)).unionByName(newer.select(key, *columns).withColumn("_new", F.lit(True)))

    def side(value: Column, new: bool) -> Column:
        return F.array_sort(F.collect_set(F.when(F.col("_new") == new, value)))

    # the hash skips NULLs, so where they stand is hashed too
    row = F.xxhash64(*columns, *[F.col(c).isNull() for c in columns])
    sides = both.groupBy(key).agg(side(row, False).alias("_before"), side(row, True).alias("_after"))
    differing = sides.where("_before != _after")
    pairs = differing.where("size(_before) > 0 AND size(_after) > 0").select(key)

    def values(column: str, new: bool) -> Column:
        return side(F.struct(column), new)

    compared = matching(both, pairs, [key]).groupBy(key).agg(
        *[(~values(c, False).eqNullSafe(values(c, True))).alias(c) for c in columns]
    )
    names = F.array_join(F.array_compact(F.array(*[F.when(F.col(c), c) for c in columns])), ", ")
    changed = compared.select(key, F.lit("changed").alias("change"), names.alias("changed_columns"))
    gone = F.when(F.size("_after") == 0, "removed").otherwise("added")
    alone = differing.where("size(_before) = 0 OR size(_after) = 0")
    return alone.select(key, gone.alias("change"), F.lit(None).cast("string").alias("changed_columns")).unionByName(changed)


def _as_type(column: str, held: DataType, wanted: DataType) -> Column:
    """A column in another type; a value that it can't hold unchanged fails the job."""
    value = F.col(column)
    if held == wanted:
        return value
    cast = value.try_cast(wanted)
    same = cast.cast(held) == value
    if isinstance(wanted, IntegralType):
        # beyond 2**53 a floating-point number no longer tells which whole number it was
        same = same & (F.abs(value.cast("double")) <= 2.0**53)
    message = F.concat(F.lit(f"{column} can't be read as {wanted.simpleString()}: "), value.cast("string"))
    return F.when(value.isNull() | F.coalesce(same, F.lit(False)), cast).otherwise(F.raise_error(message).cast(wanted))


def snapshot_history(spark: SparkSession, table_dir: str) -> DataFrame:
    """Every row of every complete snapshot, with its stamp in ``snapshot``.

    Columns and their types are those of the newest snapshot; older ones are
    matched by name, and a column that a snapshot lacks is NULL there. Snapshots
    with the same schema are scanned together.
    """
    names = [d for d in L.list_dirs(spark, table_dir) if d.startswith(L.SNAPSHOT_PREFIX) and L.is_complete(spark, f"{table_dir}/{d}")]
    if not names:
        raise FileNotFoundError(f"no complete snapshot under {table_dir}")
    schemas = {name: spark.read.parquet(f"{table_dir}/{name}").schema for name in sorted(names)}
    newest = schemas[max(names)]
    alike: dict[str, list[str]] = {}
    for name, schema in schemas.items():
        alike.setdefault(schema.json(), []).append(f"{table_dir}/{name}")
    parts = []
    for paths in alike.values():
        rows = spark.read.parquet(*paths)
        stamp = F.regexp_extract(F.col("_metadata.file_path"), rf"/{L.SNAPSHOT_PREFIX}([^/]+)/[^/]+\z", 1)
        own = {f.name: f.dataType for f in rows.schema.fields}
        columns = [_as_type(f.name, own[f.name], f.dataType) if f.name in own else F.lit(None).cast(f.dataType) for f in newest.fields]
        parts.append(rows.select(stamp.alias("snapshot"), *[c.alias(f.name) for c, f in zip(columns, newest.fields)]))
    return reduce(DataFrame.unionByName, parts)
