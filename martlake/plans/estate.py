"""Schema-estate jobs over the table catalog, column inventory and data dictionary.

Each job takes a session and the folder holding the inventory tables.  The
``*_SQL`` constants state the same results in DuckDB SQL over views named
like the source tables; the test suite compares the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlake.operators import estate as es
from martlake.sources.exports import Tables

DOCUMENTATION_COVERAGE_SQL = """
WITH c AS (SELECT (SELECT count(*) FROM estate_tables) AS physical,
                  (SELECT count(DISTINCT logical_id) FROM estate_tables) AS logical,
                  (SELECT count(*) FROM estate_dictionary) AS dictionary_rows,
                  (SELECT count(DISTINCT logical_id) FROM estate_dictionary
                    WHERE logical_id IN (SELECT logical_id FROM estate_tables)) AS documented)
SELECT *, 100.0 * documented / logical AS coverage_pct,
       100.0 * dictionary_rows / physical AS naive_coverage_pct FROM c
"""

CLONE_REDUNDANCY_SQL = """
SELECT copies, count(*) AS tables, count(*) * (copies - 1) AS redundant
FROM (SELECT logical_id, count(*) AS copies FROM estate_tables GROUP BY 1) GROUP BY copies
"""

TABLES_PER_SERVER_SQL = """
SELECT schema_name, count(*) AS tables, count(DISTINCT logical_id) AS logical
FROM estate_tables GROUP BY 1
"""

_DIFF_CTE = """
inv AS (SELECT logical_id, column_name, schema_name, min(upper(trim(dtype))) AS dtype
        FROM estate_columns GROUP BY ALL),
cp AS (SELECT logical_id, count(DISTINCT schema_name) AS copies FROM inv GROUP BY 1),
pc AS (SELECT logical_id, column_name, count(*) AS present, count(DISTINCT dtype) AS types
       FROM inv GROUP BY ALL),
diff AS (SELECT inv.*, present = copies AS common, present = 1 AS one_server, types >= 2 AS conflict
         FROM inv JOIN pc USING (logical_id, column_name) JOIN cp USING (logical_id))
"""

SCHEMA_DIFF_SQL = "WITH " + _DIFF_CTE + " SELECT * FROM diff"

SCHEMA_DRIFT_SQL = "WITH " + _DIFF_CTE + """,
d AS (SELECT p.logical_id, c.copies, count(*) AS union_cols,
             count(*) FILTER (WHERE p.present = c.copies) AS common_cols,
             count(*) FILTER (WHERE p.present = 1) AS one_server_cols,
             count(*) FILTER (WHERE p.types >= 2) AS conflict_cols
      FROM pc p JOIN cp c USING (logical_id) WHERE c.copies >= 2 GROUP BY p.logical_id, c.copies)
SELECT *, union_cols > common_cols OR conflict_cols > 0 AS drifted FROM d
"""

DRIFT_PREVALENCE_SQL = "WITH " + _DIFF_CTE + """,
d AS (SELECT p.logical_id, c.copies, count(*) AS union_cols,
             count(*) FILTER (WHERE p.present = c.copies) AS common_cols,
             count(*) FILTER (WHERE p.present = 1) AS one_server_cols,
             count(*) FILTER (WHERE p.types >= 2) AS conflict_cols
      FROM pc p JOIN cp c USING (logical_id) WHERE c.copies >= 2 GROUP BY p.logical_id, c.copies)
SELECT count(*) AS tables,
       100.0 * avg(CASE WHEN union_cols > common_cols OR conflict_cols > 0 THEN 1 ELSE 0 END)
         AS drifted_pct,
       100.0 * avg(CASE WHEN one_server_cols > 0 THEN 1 ELSE 0 END) AS one_server_pct,
       100.0 * avg(CASE WHEN conflict_cols > 0 THEN 1 ELSE 0 END) AS conflict_pct,
       (SELECT logical_id FROM d WHERE union_cols >= 12 AND one_server_cols > 0 AND conflict_cols > 0
        ORDER BY union_cols DESC, logical_id LIMIT 1) AS worst_logical_id
FROM d
"""

SUPERSET_SCHEMA_SQL = "WITH " + _DIFF_CTE + """,
c AS (SELECT logical_id, column_name, bool_or(conflict) AS conflict, bool_or(one_server) AS one_server,
             min(dtype) AS t FROM diff GROUP BY ALL)
SELECT logical_id, CAST(row_number() OVER (PARTITION BY logical_id ORDER BY column_name) AS INT)
         AS position, column_name,
       CASE WHEN conflict THEN 'STRING' ELSE t END AS target_type,
       CASE WHEN conflict THEN 'type conflict' WHEN one_server THEN 'one server' END AS note
FROM c
UNION ALL
SELECT DISTINCT logical_id, 0, 'server_source', 'STRING', NULL FROM diff
"""

VALIDATE_ESTATE_INVENTORY_SQL = """
WITH c AS (SELECT schema_name, logical_id, count(DISTINCT column_name) AS inventoried
           FROM estate_columns GROUP BY ALL)
SELECT t.schema_name, t.logical_id, t.n_columns AS recorded, coalesce(c.inventoried, 0) AS inventoried
FROM estate_tables t LEFT JOIN c USING (schema_name, logical_id)
WHERE t.n_columns <> coalesce(c.inventoried, 0)
"""

STALE_DICTIONARY_ENTRIES_SQL = """
WITH p AS (SELECT logical_id, count(*) AS entries FROM estate_dictionary GROUP BY 1)
SELECT logical_id, 'stale' AS issue, entries FROM p
WHERE logical_id NOT IN (SELECT logical_id FROM estate_tables)
UNION ALL SELECT logical_id, 'repeated', entries FROM p WHERE entries > 1
"""


def documentation_coverage(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return es.documentation_coverage(t["estate_tables"], t["estate_dictionary"])


def clone_redundancy(spark: SparkSession, root: str) -> DataFrame:
    return es.clone_redundancy(Tables(spark, root)["estate_tables"])


def tables_per_server(spark: SparkSession, root: str) -> DataFrame:
    return es.tables_per_server(Tables(spark, root)["estate_tables"])


def schema_diff(spark: SparkSession, root: str) -> DataFrame:
    return es.schema_diff(Tables(spark, root)["estate_columns"])


def schema_drift(spark: SparkSession, root: str) -> DataFrame:
    return es.schema_drift(Tables(spark, root)["estate_columns"])


def drift_prevalence(spark: SparkSession, root: str) -> DataFrame:
    return es.drift_prevalence(schema_drift(spark, root))


def superset_schema(spark: SparkSession, root: str) -> DataFrame:
    return es.superset_schema(schema_diff(spark, root))


def consolidate_copies(spark: SparkSession, root: str) -> DataFrame:
    """The merge of every copy into its superset schema, as a per-column fill plan.

    For each (logical table, server copy, target column): copy the source
    column as is, cast it to the widened type, or fill with null when the
    copy lacks it.  :func:`martlake.operators.estate.consolidate_tables`
    applies such a plan to the copies' rows.
    """
    diff = schema_diff(spark, root)
    return es.merge_plan(diff, es.superset_schema(diff))


def merge_registered_copies(spark: SparkSession, root: str, target: str, table: str = "{schema_name}.{physical_name}") -> DataFrame:
    """Merge the rows of all copies of every logical table, read by name from the session's catalog.

    ``table`` says how a copy is named there, by its inventory columns.  Each
    logical table is written below ``target`` in its superset schema, copies that
    are not registered are reported with null rows.  Returns logical_id,
    schema_name and rows.  The driver loops over the inventory, not over data.
    """
    t = Tables(spark, root)
    superset = es.superset_schema(schema_diff(spark, root)).where(F.col("column_name") != es.SOURCE_COLUMN)
    columns = superset.groupBy("logical_id").agg(F.array_sort(F.collect_list(F.struct("position", "column_name", "target_type"))).alias("c"))
    spec = {r["logical_id"]: [(c["column_name"], c["target_type"]) for c in r["c"]] for r in columns.collect()}
    inventory: dict[str, dict[str, str]] = {}
    for r in t["estate_tables"].distinct().collect():
        inventory.setdefault(r["logical_id"], {})[r["schema_name"]] = table.format(**r.asDict())
    counts = []
    for logical_id, copies in sorted(inventory.items()):
        found = {server: spark.table(name) for server, name in copies.items() if spark.catalog.tableExists(name)}
        counts += [(logical_id, server, None) for server in copies if server not in found]
        if found:
            path = f"{target.rstrip('/')}/{logical_id}"
            es.consolidate_tables(found, spec[logical_id]).write.mode("overwrite").parquet(path)
            merged = spark.read.parquet(path).groupBy(es.SOURCE_COLUMN).count().collect()
            counts += [(logical_id, server, n) for server, n in ({s: 0 for s in found} | dict(merged)).items()]
    return spark.createDataFrame(counts, "logical_id STRING, schema_name STRING, rows BIGINT")


def superset_ddl(spark: SparkSession, root: str) -> DataFrame:
    return es.superset_ddl(superset_schema(spark, root))


def validate_estate_inventory(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return es.validate_inventory(t["estate_tables"], t["estate_columns"])


def stale_dictionary_entries(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return es.stale_dictionary_entries(t["estate_dictionary"], t["estate_tables"])
