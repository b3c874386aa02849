"""Typed reads of the raw marketplace exports and the estate inventory.

Each export has a declared schema.  Before any data is read, the column names
present in the source are compared with the required ones (exact, case
sensitive); a missing column stops the job with the table and column names.
Extra columns are allowed and dropped.  Values are cast by name to the
declared types, so a CSV column order never matters.

An export is a Parquet, CSV or JSON file or folder, told by its suffix, so every
job runs on text exports too.  Text is split over tasks wherever its layout allows.

A folder whose exports name their columns otherwise says so in ``columns.json``:
``{"raw_transactions": {"txn_id": "transaction no", ...}, ...}`` maps the declared
names to the folder's own, and every job then runs on it as it is.
"""

from __future__ import annotations

import json
import warnings
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (DoubleType, LongType, StringType, StructField, StructType,
                               TimestampNTZType)

_T = {"BIGINT": LongType(), "STRING": StringType(), "DOUBLE": DoubleType(),
      "TIMESTAMP_NTZ": TimestampNTZType()}

# Declared schemas of every source table: (column, Spark type name), in file order.
SCHEMAS: dict[str, list[tuple[str, str]]] = {
    "raw_transactions": [
        ("txn_id", "BIGINT"), ("order_id", "STRING"), ("order_ts_utc", "TIMESTAMP_NTZ"),
        ("status", "STRING"), ("customer_id", "STRING"), ("cust_signup_ts", "TIMESTAMP_NTZ"),
        ("cust_channel", "STRING"), ("cust_region", "STRING"), ("merchant_id", "STRING"),
        ("category_raw", "STRING"), ("product_id", "STRING"), ("qty", "BIGINT"),
        ("unit_price", "DOUBLE"), ("discount", "DOUBLE"), ("exported_at", "TIMESTAMP_NTZ")],
    "product_export": [("product_id", "STRING"), ("merchant_id", "STRING"),
                       ("catalog_price", "DOUBLE")],
    "merchant_extract": [("merchant_key", "STRING"), ("legacy_id", "STRING"),
                         ("category", "STRING"), ("tier", "STRING"), ("onboarded", "STRING")],
    "payment_export": [("pmt_ref", "STRING"), ("order_id", "STRING"), ("method", "STRING"),
                       ("amount_reported", "DOUBLE"), ("paid_at", "TIMESTAMP_NTZ")],
    "return_log": [("return_id", "STRING"), ("order_id", "STRING"), ("reason", "STRING"),
                   ("return_ts", "TIMESTAMP_NTZ")],
    "promo_enrollment": [("enrollment_id", "STRING"), ("customer_id", "STRING"),
                         ("campaign_code", "STRING"), ("enrolled_at", "TIMESTAMP_NTZ")],
    "order_status_log": [("change_id", "BIGINT"), ("order_id", "STRING"), ("status", "STRING"),
                         ("changed_at", "TIMESTAMP_NTZ"), ("exported_at", "TIMESTAMP_NTZ")],
    "estate_tables": [("schema_name", "STRING"), ("physical_name", "STRING"),
                      ("logical_id", "STRING"), ("logical_name", "STRING"), ("domain", "STRING"),
                      ("n_columns", "BIGINT")],
    "estate_columns": [("schema_name", "STRING"), ("logical_id", "STRING"),
                       ("column_name", "STRING"), ("dtype", "STRING")],
    "estate_dictionary": [("logical_id", "STRING"), ("logical_name", "STRING"),
                          ("domain", "STRING"), ("description", "STRING"), ("owner", "STRING")],
}

SUFFIXES = {"parquet": ".parquet", "csv": ".csv", "json": ".json"}
COLUMN_NAMES_FILE = "columns.json"
NO_VALUE = "\0"
RAW_EXPORTS = ("raw_transactions", "product_export", "merchant_extract", "payment_export")


class MissingColumnsError(ValueError):
    """A source lacks required columns; names the table and the columns."""

    def __init__(self, table: str, path: str, missing: list[str]):
        self.table, self.path, self.missing = table, path, missing
        super().__init__(f"{table} ({path}) is missing required columns: {', '.join(missing)}")


def column_names(name: str) -> list[str]:
    return [c for c, _ in SCHEMAS[name]]


def schema_of(name: str) -> StructType:
    return StructType([StructField(c, _T[t], True) for c, t in SCHEMAS[name]])


def source_path(root: str, name: str, fmt: str = "parquet") -> str:
    return f"{root.rstrip('/')}/{name}{SUFFIXES[fmt]}"


def _exists(spark: SparkSession, path: str) -> bool:
    file = spark._jvm.org.apache.hadoop.fs.Path(path)
    return file.getFileSystem(spark._jsc.hadoopConfiguration()).exists(file)


def find_format(spark: SparkSession, root: str, name: str) -> str:
    """The format in which the folder holds an export; Parquet goes first, and is assumed if there is none."""
    return next((fmt for fmt in SUFFIXES if _exists(spark, source_path(root, name, fmt))), "parquet")


def own_names(spark: SparkSession, root: str) -> dict[str, dict[str, str]]:
    """Per export, the folder's own name of each declared column that it names otherwise."""
    path = f"{root.rstrip('/')}/{COLUMN_NAMES_FILE}"
    names = json.loads(spark.read.text(path, wholetext=True).first()[0]) if _exists(spark, path) else {}
    unknown = sorted(f"{t}.{c}" for t, columns in names.items() for c in columns if c not in dict(SCHEMAS.get(t, [])))
    if unknown:
        raise ValueError(f"{path} names columns that no export declares: {', '.join(unknown)}")
    return names


def _declared_names(raw: DataFrame, own: dict[str, str]) -> DataFrame:
    """The export under the declared names; a column that merely has the name of a mapped one is left out."""
    if not own:
        return raw
    mapped = [F.col(f"`{theirs.replace('`', '``')}`").alias(ours) for ours, theirs in own.items() if theirs in raw.columns]
    others = [F.col(f"`{c.replace('`', '``')}`") for c in raw.columns if c not in own and c not in own.values()]
    return raw.select(*mapped, *others)


def _read_csv(spark: SparkSession, path: str) -> DataFrame:
    """All columns of a CSV export as text.  Null (nothing) and empty text (two quotes) differ; outer spaces stay.

    A line with an odd number of quotes means that some value holds a line break.
    Only then is each file read by one task.
    """
    text = spark.read.text(path)
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    broken = not text.where(quotes % 2 == 1).isEmpty()
    return (spark.read.option("header", True).option("quote", '"').option("escape", '"').option("nullValue", NO_VALUE)
            .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
            .option("maxCharsPerColumn", -1).option("multiLine", broken).csv(path))


def _read_json(spark: SparkSession, path: str) -> DataFrame:
    """All fields of a JSON export as text, from one large array of flat records or from one record per line.

    The file is cut behind each closing brace, so many tasks share one array.  If a
    value holds a brace, the pieces aren't valid records; the file is then
    read by one task, with a warning.
    """
    piece = F.regexp_replace("value", r"^[\s,\[\]]+", "")
    records = (spark.read.option("lineSep", "}").text(path).select(piece.alias("piece")).where("piece != ''")
               .select(F.from_json(F.concat("piece", F.lit("}")), "map<string,string>").alias("record")))
    keys = [r[0] for r in records.select(F.explode(F.coalesce(F.map_keys("record"), F.array(F.lit(NO_VALUE))))).distinct().collect()]
    if NO_VALUE in keys:
        warnings.warn(f"{path} can't be split into records; one task reads each file", stacklevel=2)
        return spark.read.option("multiLine", True).option("primitivesAsString", True).json(path)
    return records.select(*[F.col("record")[k].alias(k) for k in sorted(keys)])


def read_raw(spark: SparkSession, path: str, fmt: str) -> DataFrame:
    """An export as it is: Parquet with its own types, CSV and JSON as text."""
    return {"csv": _read_csv, "json": _read_json}.get(fmt, lambda s, p: s.read.parquet(p))(spark, path)


def _missing(raw: DataFrame, name: str) -> list[str]:
    return [c for c in column_names(name) if c not in raw.columns]


def _typed(raw: DataFrame, name: str) -> list[Column]:
    present = dict(raw.dtypes)
    return [(F.col(f.name) if present[f.name] == f.dataType.simpleString() else F.col(f.name).try_cast(f.dataType)).alias(f.name)
            for f in schema_of(name).fields]


def read_export(spark: SparkSession, root: str, name: str, fmt: str | None = None) -> DataFrame:
    """Read one export under its declared schema, failing early on missing columns."""
    raw = checked_exports(spark, root, [name], fmt)[name]
    return raw.select(*_typed(raw, name))


@dataclass
class Tables:
    """Lazily read source tables of one data folder, each read once per job."""

    spark: SparkSession
    root: str
    fmt: str | None = None
    _cache: dict = field(default_factory=dict)

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_export(self.spark, self.root, name, self.fmt)
        return self._cache[name]

    @property
    def lines(self) -> DataFrame:
        return self["raw_transactions"]

    @property
    def products(self) -> DataFrame:
        return self["product_export"]

    @property
    def merchants(self) -> DataFrame:
        return self["merchant_extract"]

    @property
    def payments(self) -> DataFrame:
        return self["payment_export"]

    @property
    def returns(self) -> DataFrame:
        return self["return_log"]

    @property
    def promos(self) -> DataFrame:
        return self["promo_enrollment"]


def checked_exports(spark: SparkSession, root: str, tables=RAW_EXPORTS, fmt: str | None = None) -> dict[str, DataFrame]:
    """Every export as it is but under the declared names, after the columns of all of them were checked.

    A missing one raises MissingColumnsError.
    """
    raws, own = {}, own_names(spark, root)
    for name in tables:
        found = fmt or find_format(spark, root, name)
        path = source_path(root, name, found)
        raws[name] = _declared_names(read_raw(spark, path, found), own.get(name, {}))
        if _missing(raws[name], name):
            raise MissingColumnsError(name, path, _missing(raws[name], name))
    return raws


def ingest_raw_exports(spark: SparkSession, root: str, fmt: str | None = None,
                       tables=RAW_EXPORTS) -> DataFrame:
    """Header check of every raw export, then a typed read and row count of each.

    All headers are checked before any data is read; the first table with a
    missing column raises :class:`MissingColumnsError`.
    """
    parts = [raw.select(*_typed(raw, name)).agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit(name).alias("source"), "rows", F.array().cast("array<string>").alias("missing"))
        for name, raw in checked_exports(spark, root, tables, fmt).items()]
    return reduce(DataFrame.unionByName, parts)


def load_text_exports(spark: SparkSession, root: str, target: str, fmt: str | None = None, tables=RAW_EXPORTS) -> DataFrame:
    """Load text exports as typed Parquet tables below ``target``, and count what didn't fit its type.

    The columns of all files are checked first.  A value that doesn't fit becomes
    null, and its row names the column in ``unparsed``, beside the typed columns.
    Returns per (source, column_name): rows, nulls (in the file already), unparsed
    and distinct_values (typed, without nulls).  Each column is counted on its own, so a
    task holds the values of one column at a time.
    """
    counted = []
    for name, raw in checked_exports(spark, root, tables, fmt).items():
        columns = column_names(name)
        failed = [F.when(F.col(c).isNotNull() & typed.isNull(), F.lit(c)) for c, typed in zip(columns, _typed(raw, name), strict=True)]
        path = f"{target.rstrip('/')}/{name}"
        (raw.select(*_typed(raw, name), F.array_compact(F.array(*failed)).alias("unparsed"))
         .write.mode("overwrite").parquet(path))
        loaded = spark.read.parquet(path)
        for c in columns:
            # As text, 0.0 and -0.0 differ.
            value = F.col(c).cast("string") if dict(loaded.dtypes)[c] == "double" else F.col(c)
            values = loaded.groupBy(value.alias("value"), F.array_contains("unparsed", c).alias("failed")).count()
            counted.append(values.agg(
                F.sum("count").alias("rows"),
                F.sum(F.when(F.col("value").isNull() & ~F.col("failed"), F.col("count"))).alias("nulls"),
                F.sum(F.when(F.col("failed"), F.col("count"))).alias("unparsed"),
                F.count("value").alias("distinct_values")).where("rows > 0").select(
                F.lit(name).alias("source"), F.lit(c).alias("column_name"), "rows",
                F.coalesce("nulls", F.lit(0)).alias("nulls"), F.coalesce("unparsed", F.lit(0)).alias("unparsed"), "distinct_values"))
    return reduce(DataFrame.unionByName, counted)
