"""Reading headed CSV exports faithfully.

Spark's CSV defaults split quoted multi-line fields, use backslash as the
escape character and keep tokens such as ``NA`` as text. Exports here quote
text with double quotes, double inner quotes and may break lines inside a
field, so the reader sets ``multiLine`` and ``escape='"'`` and maps the usual
missing-value tokens to NULL. Optional type inference is one distributed
aggregation over all columns, not a driver-side sample.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from lakemart.functions.casts import exact_cast
from lakemart.sources.csv_records import csv_records, needs_splitting
from lakemart.sources.tables import ROW_ORD

# Field values read as missing: the empty field and the usual spellings of NA.
NULL_TOKENS = ("", "#N/A", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null")

INTEGER_PATTERN = r"^[+-]?\d+\z"
DECIMAL_PATTERN = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\z"
BYTE_ORDER_MARK = "\ufeff"


def null_tokens_to_null(col: Column) -> Column:
    return F.when(~col.isin(*NULL_TOKENS), col)


def read_csv_text(spark: SparkSession, path: str, multi_line: bool = True) -> DataFrame:
    """Every field as text, missing-value tokens as NULL, rows tagged with file order.

    ``multi_line`` keeps quoted line breaks inside one field. Files too large
    for one task are then read twice by many tasks; turn it off for huge files
    known to have no such breaks, which need one reading only.
    """
    options = {"quote": '"', "escape": '"', "mode": "PERMISSIVE"}
    reader = spark.read.options(**options, header=True, multiLine=multi_line, inferSchema=False, encoding="UTF-8")
    df = reader.csv(path)
    names = [c.replace(BYTE_ORDER_MARK, "") for c in df.columns]
    records = csv_records(spark, path) if multi_line and needs_splitting(spark, path) else None
    if records is None:
        df, file = df.toDF(*names), F.col("_metadata.file_path")
    else:
        fields = ", ".join(f"c{i} string" for i in range(len(names)))
        parsed = records.select("file", F.from_csv(F.col("record").cast("string"), fields, options).alias("r"))
        df = parsed.select(F.col("file").alias(ROW_ORD), *[F.col(f"r.c{i}").alias(c) for i, c in enumerate(names)])
        file = F.col(ROW_ORD)
    return df.select(
        *[null_tokens_to_null(F.col(f"`{c}`")).alias(c) for c in names],
        F.struct(file.alias("file"), F.monotonically_increasing_id().alias("pos")).alias(ROW_ORD),
    )


def infer_types(df: DataFrame) -> DataFrame:
    """Cast text columns whose every value is an integer to bigint, or a number to double.

    One aggregation counts, per column, the non-NULL values that are not
    integers and not numbers; columns with no such value are cast. All-NULL
    columns stay text, and so do columns with whole numbers beyond 64 bits.
    """
    text_cols = [f.name for f in df.schema.fields if isinstance(f.dataType, StringType) and f.name != ROW_ORD]
    if not text_cols:
        return df
    aggs = []
    for i, c in enumerate(text_cols):
        v = F.col(f"`{c}`")
        aggs += [
            F.count(v).alias(f"n{i}"),
            F.count_if(v.isNotNull() & ~v.rlike(INTEGER_PATTERN)).alias(f"i{i}"),
            F.count_if(v.rlike(INTEGER_PATTERN) & v.try_cast("bigint").isNull()).alias(f"w{i}"),
            F.count_if(v.isNotNull() & ~v.rlike(DECIMAL_PATTERN)).alias(f"d{i}"),
        ]
    stats = df.agg(*aggs).first()
    casts = {}
    for i, c in enumerate(text_cols):
        if stats[f"n{i}"] == 0 or stats[f"w{i}"] > 0:
            continue
        if stats[f"i{i}"] == 0:
            casts[c] = "bigint"
        elif stats[f"d{i}"] == 0:
            casts[c] = "double"
    return df.select(*[F.col(f"`{c}`").cast(casts[c]).alias(c) if c in casts else F.col(f"`{c}`") for c in df.columns])


def read_csv(spark: SparkSession, path: str, schema: dict[str, str] | None = None, infer: bool = True, multi_line: bool = True) -> DataFrame:
    """A headed CSV with missing-value tokens as NULL and typed columns.

    ``schema`` maps column names to Spark types and wins over inference
    (declare zip codes as text to keep their leading zeros). A value that its
    declared type can't hold unchanged fails the job.
    """
    df = read_csv_text(spark, path, multi_line=multi_line)
    if infer:
        declared = set(schema or {})
        rest = df.select(*[c for c in df.columns if c not in declared])
        inferred = infer_types(rest)
        types = {f.name: f.dataType for f in inferred.schema.fields}
        df = df.select(*[F.col(f"`{c}`").cast(types[c]).alias(c) if c in types and c != ROW_ORD else F.col(f"`{c}`") for c in df.columns])
    if schema:
        df = df.select(*[exact_cast(c, schema[c]).alias(c) if c in schema else F.col(f"`{c}`") for c in df.columns])
    return df


def write_csv(df: DataFrame, path: str, folders_by: str | None = None) -> None:
    """Write headed, comma-separated CSV with every text field double-quoted.

    NULL is written as an empty field; inner quotes are doubled; surrounding
    whitespace is kept (Spark's writer trims it unless told otherwise). With
    ``folders_by`` each value of that column gets its own folder, without the column.
    """
    (
        df.write.mode("overwrite")
        .partitionBy(*([folders_by] if folders_by else []))
        .option("header", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("quoteAll", True)
        .option("escape", '"')
        .option("nullValue", "")
        .option("emptyValue", '""')
        .csv(path)
    )
