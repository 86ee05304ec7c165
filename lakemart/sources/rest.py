"""Reading JSON records from a web service as a Spark data source.

``json_api`` is a Python data source: one input partition per request
parameter (for example one per year), each fetching its URL inside an
executor with a timeout. A missing or unreadable answer fails the task and
with it the job, so a broken fetch never lands as an empty extract. The body
is returned as text and decoded with ``from_json`` on the JVM side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

DEFAULT_TIMEOUT_SECONDS = 30
RAW_SCHEMA = "param string, url string, body string"


class _ParamPartition(InputPartition):
    def __init__(self, param: str, url: str):
        self.param = param
        self.url = url


class _JsonApiReader(DataSourceReader):
    def __init__(self, options: dict):
        self.template = options["url"]
        self.params = [p for p in options.get("params", "").split(",") if p != ""]
        self.timeout = float(options.get("timeout", DEFAULT_TIMEOUT_SECONDS))

    def partitions(self):
        if not self.params:
            return [_ParamPartition("", self.template)]
        return [_ParamPartition(p, self.template.replace("{param}", p)) for p in self.params]

    def read(self, partition):
        import urllib.request

        with urllib.request.urlopen(partition.url, timeout=self.timeout) as resp:
            status = getattr(resp, "status", None)
            if status is not None and status >= 400:
                raise OSError(f"HTTP {status} from {partition.url}")
            body = resp.read().decode("utf-8")
        if not body.strip():
            raise ValueError(f"empty answer from {partition.url}")
        yield (partition.param, partition.url, body)


class JsonApiDataSource(DataSource):
    """``spark.read.format("json_api").option("url", ".../{param}").option("params", "2017,2018")``."""

    @classmethod
    def name(cls):
        return "json_api"

    def schema(self):
        return RAW_SCHEMA

    def reader(self, schema):
        return _JsonApiReader(self.options)


def register(spark: SparkSession) -> None:
    spark.dataSource.register(JsonApiDataSource)


def read_json_api(
    spark: SparkSession,
    url_template: str,
    params: list[str],
    record_schema: str,
    timeout: float = DEFAULT_TIMEOUT_SECONDS,
) -> DataFrame:
    """Records of every requested parameter, decoded with ``record_schema``.

    The answer must be a JSON array of objects; a body that does not decode
    as one fails the read. Columns: ``param``, ``url``, then the record fields.
    """
    register(spark)
    raw = (
        spark.read.format("json_api")
        .option("url", url_template)
        .option("params", ",".join(params))
        .option("timeout", str(timeout))
        .load()
    )
    parsed = raw.select("param", "url", F.from_json("body", f"array<struct<{record_schema}>>").alias("_recs"), F.ltrim("body").startswith("[").alias("_array"))
    checked = parsed.select(
        "param",
        "url",
        F.when(F.col("_recs").isNotNull() & F.col("_array"), F.col("_recs")).otherwise(
            F.raise_error(F.concat(F.lit("unreadable JSON answer from "), F.col("url")))
        ).alias("_recs"),
    )
    return checked.select("param", "url", F.inline("_recs"))
