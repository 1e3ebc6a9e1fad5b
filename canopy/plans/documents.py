"""Entity document jobs: one JSON document per member from its score rows, exported as one
key-value cell per member."""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from canopy.operators import documents as Doc
from canopy.operators import hierarchy as H
from canopy.sinks.tables import default_output_root, publish_kv_cells
from canopy.sources.files import read_sql_text, scan_query_source
from canopy.sources.tables import INVENTORY, NODES, SCORES, read_table

DEFAULT_FAMILY = "offers"
DEFAULT_QUALIFIER = "document"

MEMBER_OFFER_DOCUMENTS_SQL = """
WITH w AS (
  SELECT id_no, modelCode,
         arg_max(R_BB, struct_pack(s := seq, r := R_BB))
           FILTER (WHERE modelCode IS NOT NULL AND R_BB IS NOT NULL) AS v
  FROM member_scores WHERE id_no IS NOT NULL GROUP BY id_no, modelCode
)
SELECT id_no,
       '{' || coalesce(string_agg(to_json(modelCode) || ':' || to_json(v), ',' ORDER BY modelCode)
                       FILTER (WHERE v IS NOT NULL), '') || '}' AS document,
       (count(*) FILTER (WHERE v IS NOT NULL))::INT AS codes
FROM w GROUP BY id_no
"""


def member_offer_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One JSON document per member id, the latest row winning per model code."""
    return Doc.member_offer_documents(read_table(spark, tables_dir, SCORES))


ENTITY_DOCUMENTS_EXPORT_SQL = f"""
SELECT encode(id_no) AS row_key, encode('{DEFAULT_FAMILY}') AS family,
       encode('{DEFAULT_QUALIFIER}') AS qualifier, encode(document) AS value
FROM ({MEMBER_OFFER_DOCUMENTS_SQL})
"""


def entity_documents_export(spark: SparkSession, tables_dir: str, family: str = DEFAULT_FAMILY,
                            qualifier: str = DEFAULT_QUALIFIER, out_root: str | None = None,
                            source_sql: str | None = None) -> DataFrame:
    """Fold each member's rows into one document and store it as one cell per member.

    The score rows are the ``member_scores`` table, or the result of a stored query
    (``source_sql``, run over the table set's tables registered as views) returning
    ``id_no, modelCode, R_BB, seq``. Each run publishes the complete cell set as the cell
    table's new snapshot: a member's cell is replaced on rerun, never duplicated.
    """
    scores = read_table(spark, tables_dir, SCORES)
    if source_sql is not None:
        scores = scan_query_source(spark, source_sql, {SCORES: scores})
    cells = Doc.kv_cells(Doc.member_offer_documents(scores), family, qualifier)
    _, table = publish_kv_cells(cells, f"{out_root or default_output_root(spark)}/member_cells")
    return table


EXACT_DISTINCT_MEMBERS_BY_CODE_SQL = """
SELECT modelCode, count(DISTINCT id_no) AS members_estimate FROM member_scores
WHERE id_no IS NOT NULL AND modelCode IS NOT NULL GROUP BY modelCode
"""


def approx_distinct_members_by_code(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct members scored per model code."""
    return Doc.approx_distinct_members_by_code(read_table(spark, tables_dir, SCORES))


#: Entries of the project documents; a stored query of the same columns can take its place.
PROJECT_PROFILES = Path(__file__).with_name("project_profiles.sql")


def project_profile_documents(spark: SparkSession, tables_dir: str, query_file: str | None = None, out_root: str | None = None) -> DataFrame:
    """Fold the rows ``projectid, entry, value`` of a stored query into one JSON document per project.

    The query sees ``project_paths`` (projects that resolve, with organization and folders) and
    ``resource_inventory``. Each run publishes all documents as key-value cells, which replace those of the run before.
    """
    query = read_sql_text(spark, query_file) if query_file else PROJECT_PROFILES.read_text(encoding="utf-8")
    views = {"project_paths": H.resolved_projects(H.walk_chains(read_table(spark, tables_dir, NODES))), "resource_inventory": read_table(spark, tables_dir, INVENTORY)}
    rows = scan_query_source(spark, query, views).select(
        F.col("projectid").alias("id_no"), F.col("entry").alias("modelCode"), F.col("value").alias("R_BB"), F.lit(0).alias("seq"))
    _, cells = publish_kv_cells(Doc.kv_cells(Doc.member_offer_documents(rows), "profiles", DEFAULT_QUALIFIER),
                                f"{out_root or default_output_root(spark)}/project_cells")
    return cells.select(F.decode("row_key", "UTF-8").alias("projectid"), F.decode("value", "UTF-8").alias("document"))
