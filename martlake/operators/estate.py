"""Schema-estate audit: cloned tables across servers, their drift and a safe merge.

The inventory is data: one row per physical table (``estate_tables``), one
per column of each copy (``estate_columns``) and the data dictionary.  Every
operator is a grouped aggregate over (logical table, column) or (logical
table, server) keys, so all logical tables are audited in one pass.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SOURCE_COLUMN = "server_source"


def column_inventory(columns: DataFrame) -> DataFrame:
    """Distinct (logical_id, column_name, schema_name) with the upper-cased type."""
    return columns.groupBy("logical_id", "column_name", "schema_name").agg(
        F.min(F.upper(F.trim("dtype"))).alias("dtype"))


def documentation_coverage(tables: DataFrame, dictionary: DataFrame) -> DataFrame:
    est = tables.agg(F.count(F.lit(1)).alias("physical"),
                     F.count_distinct("logical_id").alias("logical"))
    ids = tables.select("logical_id").distinct()
    doc = dictionary.agg(F.count(F.lit(1)).alias("dictionary_rows"))
    documented = dictionary.select("logical_id").distinct().join(ids, "logical_id", "left_semi") \
        .agg(F.count(F.lit(1)).alias("documented"))
    out = est.crossJoin(doc).crossJoin(documented)
    return out.select("physical", "logical", "dictionary_rows", "documented",
                      (F.lit(100.0) * F.col("documented") / F.col("logical")).alias("coverage_pct"),
                      (F.lit(100.0) * F.col("dictionary_rows") / F.col("physical"))
                      .alias("naive_coverage_pct"))


def clone_redundancy(tables: DataFrame) -> DataFrame:
    per = tables.groupBy("logical_id").agg(F.count(F.lit(1)).alias("copies"))
    return per.groupBy("copies").agg(F.count(F.lit(1)).alias("tables")).withColumn(
        "redundant", F.col("tables") * (F.col("copies") - 1))


def tables_per_server(tables: DataFrame) -> DataFrame:
    return tables.groupBy("schema_name").agg(F.count(F.lit(1)).alias("tables"),
                                             F.count_distinct("logical_id").alias("logical"))


def schema_diff(columns: DataFrame) -> DataFrame:
    """Column x server type matrix for every logical table, in long form, with flags."""
    inv = column_inventory(columns)
    copies = inv.groupBy("logical_id").agg(F.count_distinct("schema_name").alias("_copies"))
    per_col = inv.groupBy("logical_id", "column_name").agg(
        F.count(F.lit(1)).alias("_present"), F.count_distinct("dtype").alias("_types"))
    j = inv.join(per_col, ["logical_id", "column_name"]).join(copies, "logical_id")
    return j.select("logical_id", "column_name", "schema_name", "dtype",
                    (F.col("_present") == F.col("_copies")).alias("common"),
                    (F.col("_present") == 1).alias("one_server"),
                    (F.col("_types") >= 2).alias("conflict"))


def schema_drift(columns: DataFrame) -> DataFrame:
    """Per logical table with two or more copies: union, common, one-server and conflicts."""
    diff = schema_diff(columns)
    copies = diff.groupBy("logical_id").agg(F.count_distinct("schema_name").alias("copies"))
    cols = diff.groupBy("logical_id", "column_name").agg(
        F.first("common").alias("common"), F.first("one_server").alias("one_server"),
        F.first("conflict").alias("conflict"))
    per = cols.groupBy("logical_id").agg(
        F.count(F.lit(1)).alias("union_cols"), F.count_if("common").alias("common_cols"),
        F.count_if("one_server").alias("one_server_cols"),
        F.count_if("conflict").alias("conflict_cols"))
    out = per.join(copies, "logical_id").where(F.col("copies") >= 2)
    return out.select("logical_id", "copies", "union_cols", "common_cols", "one_server_cols",
                      "conflict_cols",
                      ((F.col("union_cols") > F.col("common_cols")) | (F.col("conflict_cols") > 0))
                      .alias("drifted"))


def drift_prevalence(drift: DataFrame, min_cols: int = 12) -> DataFrame:
    worst_pool = F.col("union_cols") >= min_cols
    both = (F.col("one_server_cols") > 0) & (F.col("conflict_cols") > 0)
    return drift.agg(
        F.count(F.lit(1)).alias("tables"),
        (F.lit(100.0) * F.avg(F.col("drifted").cast("double"))).alias("drifted_pct"),
        (F.lit(100.0) * F.avg((F.col("one_server_cols") > 0).cast("double"))).alias("one_server_pct"),
        (F.lit(100.0) * F.avg((F.col("conflict_cols") > 0).cast("double"))).alias("conflict_pct"),
        F.min_by(F.when(worst_pool & both, F.col("logical_id")),
                 F.when(worst_pool & both, F.struct(-F.col("union_cols"), F.col("logical_id"))))
        .alias("worst_logical_id"))


def superset_schema(diff: DataFrame) -> DataFrame:
    """Merged target schema per logical table: server_source, then all columns by name.

    A column whose copies disagree on type is widened to STRING; notes mark
    type conflicts and columns present on one server only.
    """
    cols = diff.groupBy("logical_id", "column_name").agg(
        F.first("conflict").alias("conflict"), F.first("one_server").alias("one_server"),
        F.min("dtype").alias("_t"))
    w = Window.partitionBy("logical_id").orderBy("column_name")
    body = cols.select(
        "logical_id", F.row_number().over(w).cast("int").alias("position"), "column_name",
        F.when(F.col("conflict"), F.lit("STRING")).otherwise(F.col("_t")).alias("target_type"),
        F.when(F.col("conflict"), F.lit("type conflict"))
        .when(F.col("one_server"), F.lit("one server")).alias("note"))
    head = diff.select("logical_id").distinct().select(
        "logical_id", F.lit(0).alias("position"), F.lit(SOURCE_COLUMN).alias("column_name"),
        F.lit("STRING").alias("target_type"), F.lit(None).cast("string").alias("note"))
    return head.unionByName(body)


SPARK_TYPES = {"INT": "int", "INTEGER": "int", "BIGINT": "bigint", "SMALLINT": "smallint",
               "TINYINT": "tinyint", "FLOAT": "double", "REAL": "double", "DOUBLE": "double",
               "DATE": "date", "DATETIME": "timestamp", "TIMESTAMP": "timestamp",
               "BIT": "boolean", "BOOLEAN": "boolean"}


def spark_type_of(source_type: str) -> Column:
    """The same mapping as :func:`spark_type` for a column of type names."""
    name = F.upper(F.trim(F.col(source_type)))
    known = F.create_map(*[F.lit(x) for pair in SPARK_TYPES.items() for x in pair])
    return (F.when(name.rlike(r"^(DECIMAL|NUMERIC)\b"), F.lower(F.regexp_replace(name, "^NUMERIC", "DECIMAL")))
            .otherwise(F.coalesce(F.try_element_at(known, F.trim(F.substring_index(name, "(", 1))), F.lit("string"))))


def spark_type(source_type: str) -> str:
    """Map a source-system type name to a Spark type (text for anything unknown)."""
    name = source_type.strip().upper()
    base = name.split("(")[0].strip()
    if base in ("DECIMAL", "NUMERIC"):
        return name.replace("NUMERIC", "DECIMAL").lower()
    return SPARK_TYPES.get(base, "string")


def superset_ddl(superset: DataFrame) -> DataFrame:
    """One CREATE TABLE statement per logical table with Spark's own type names."""
    cols = superset.select("logical_id", "position", F.format_string(
        "`%s` %s", F.replace("column_name", F.lit("`"), F.lit("``")),
        spark_type_of("target_type")).alias("_c"))
    per = cols.groupBy("logical_id").agg(F.array_sort(F.collect_list(F.struct("position", "_c")))
                                         .alias("_cols"))
    return per.select("logical_id", F.concat(
        F.lit("CREATE TABLE `"), F.col("logical_id"), F.lit("` ("),
        F.array_join(F.transform("_cols", lambda x: x["_c"]), ", "), F.lit(")")).alias("ddl"))


def merge_plan(diff: DataFrame, superset: DataFrame) -> DataFrame:
    """How each copy fills each target column: copy as is, cast, or fill with null."""
    copies = diff.select("logical_id", "schema_name").distinct()
    targets = superset.where(F.col("column_name") != SOURCE_COLUMN)
    grid = copies.join(targets, "logical_id")
    src = diff.select("logical_id", "schema_name", "column_name", F.col("dtype").alias("source_type"))
    j = grid.join(src, ["logical_id", "schema_name", "column_name"], "left")
    action = (F.when(F.col("source_type").isNull(), F.lit("null_fill"))
              .when(F.col("source_type") == F.col("target_type"), F.lit("copy"))
              .otherwise(F.lit("cast")))
    return j.select("logical_id", "schema_name", "position", "column_name", "target_type",
                    "source_type", action.alias("action"))


def consolidate_tables(copies: dict[str, DataFrame], superset: DataFrame | list) -> DataFrame:
    """Merge the rows of every copy into the superset schema, losing no column.

    ``copies`` maps a server name to that copy's rows; ``superset`` lists the
    target columns (rows of :func:`superset_schema` for one logical table, or
    (column_name, target_type) pairs).  Each copy is cast to the target
    types, tagged with ``server_source`` and unioned by name, so columns
    missing from a copy are null and no row is dropped.
    """
    if isinstance(superset, DataFrame):
        spec = [(r["column_name"], r["target_type"]) for r in
                superset.where(F.col("column_name") != SOURCE_COLUMN)
                .orderBy("position").collect()]
    else:
        spec = [(c, t) for c, t in superset if c != SOURCE_COLUMN]
    parts = []
    for server, df in copies.items():
        present = set(df.columns)
        cols = [F.lit(server).alias(SOURCE_COLUMN)]
        for name, target in spec:
            typ = spark_type(target)
            cols.append((F.col(f"`{name}`").cast(typ) if name in present
                         else F.lit(None).cast(typ)).alias(name))
        parts.append(df.select(*cols))
    return reduce(lambda a, b: a.unionByName(b), parts)


def validate_inventory(tables: DataFrame, columns: DataFrame) -> DataFrame:
    """Physical tables whose recorded column count differs from the inventory."""
    counted = columns.groupBy("schema_name", "logical_id").agg(
        F.count_distinct("column_name").alias("inventoried"))
    j = tables.join(counted, ["schema_name", "logical_id"], "left").withColumn(
        "inventoried", F.coalesce("inventoried", F.lit(0)))
    return j.where(F.col("n_columns") != F.col("inventoried")).select(
        "schema_name", "logical_id", F.col("n_columns").alias("recorded"), "inventoried")


def stale_dictionary_entries(dictionary: DataFrame, tables: DataFrame) -> DataFrame:
    per = dictionary.groupBy("logical_id").agg(F.count(F.lit(1)).alias("entries"))
    present = tables.select("logical_id").distinct().withColumn("_present", F.lit(True))
    j = per.join(present, "logical_id", "left")
    stale = j.where(F.col("_present").isNull()).select("logical_id", F.lit("stale").alias("issue"),
                                                       "entries")
    repeated = j.where(F.col("entries") > 1).select("logical_id", F.lit("repeated").alias("issue"),
                                                    "entries")
    return stale.unionByName(repeated)
