"""Resource hierarchy: resolving projects through a parent-pointer node table.

The tree is a table of nodes ``(node_id, node_type, parent_id, display_name, ...)``. Every
question about ancestry (a project's organization and folders, the ancestor/descendant
closure, broken chains, subtree project counts) comes from one operator, ``walk_chains``:

* only nodes that other nodes name as their parent are followed upward, by pointer doubling: a node
  knows the nodes up to some point above it, and takes over what the node at that point knows. Each
  round doubles the distance covered, so a chain of 1,000 folders takes about 10 rounds;
* each round is checkpointed to the session's checkpoint folder, which keeps the plan short and
  survives lost executors;
* all other nodes, projects above all, are joined once to what is known of their parent; where only some
  projects are asked for, only they are;
* a node met twice ends the chain, so cycles do not loop.

A node's chain ends at the first organization (``resolved``), at a missing or NULL parent
(``missing_parent``) or at a revisit (``cycle``). A project *resolves* when its chain is
resolved and every node between it and the organization is a folder.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from canopy.functions.common import blank_to_null
from canopy.operators.joins import sized_side
from canopy.sinks.tables import cut_lineage

RESOLVED, MISSING_PARENT, CYCLE, NOT_FOUND = "resolved", "missing_parent", "cycle", "not_found"

FOLDER_STRUCTURE = "array<struct<folder_name:string,folder_level:bigint>>"


@dataclass
class Chains:
    """Result of ``walk_chains``.

    ``paths``: one row per non-organization start node: ``start_id``, ``start_type``, ``status`` and
    ``chain``, its ancestors, parent first (array of struct<id, type, name>).
    """

    paths: DataFrame

    @property
    def steps(self) -> DataFrame:
        """One row per (start node, ancestor on its chain): ``start_id``, ``start_type``, ``pos`` (1 =
        parent), ``ancestor_id``, ``ancestor_type``, ``ancestor_name``."""
        return self.paths.select("start_id", "start_type", F.posexplode("chain").alias("_pos", "a")).select(
            "start_id", "start_type", (F.col("_pos") + 1).alias("pos"), F.col("a.id").alias("ancestor_id"),
            F.col("a.type").alias("ancestor_type"), F.col("a.name").alias("ancestor_name"))

    @property
    def outcome(self) -> DataFrame:
        """One row per start node: ``start_id``, ``start_type``, ``status``, ``org_id`` and ``depth`` (folders
        between node and org) when resolved, and ``via_folders`` (every node strictly between start and
        org is a folder)."""
        resolved = F.col("status") == RESOLVED
        n = F.size("chain")
        return self.paths.select(
            "start_id", "start_type", "status", F.when(resolved, F.get("chain", n - 1)["id"]).alias("org_id"),
            F.when(resolved, n - 1).alias("depth"),
            F.forall(F.slice("chain", 1, F.greatest(n - 1, F.lit(0))), lambda a: a["type"] == "folder").alias("via_folders"))


def _chains_of_parents(nodes: DataFrame) -> DataFrame:
    """For every node that is a parent: ``id``, ``status`` and ``chain``, itself first."""
    parents = nodes.select(F.col("parent_id").alias("node_id")).where("node_id is not null").distinct()
    own = nodes.join(parents, "node_id", "left_semi")
    is_org = F.col("node_type") == "organization"
    known = cut_lineage(own.select(
        F.col("node_id").alias("id"), F.array(F.struct(F.col("node_id").alias("id"), F.col("node_type").alias("type"), F.col("display_name").alias("name"))).alias("chain"),
        F.when(is_org, RESOLVED).when(F.col("parent_id").isNull(), MISSING_PARENT).alias("status"),
        F.when(~is_org, F.col("parent_id")).alias("above")))
    while not known.where("status is null").isEmpty():
        upper = known.select(F.col("id").alias("above"), F.col("chain").alias("_chain"), F.col("status").alias("_status"), F.col("above").alias("_above"))
        both = F.concat("chain", F.coalesce("_chain", F.array().cast(known.schema["chain"].dataType)))
        revisits = F.size(F.array_distinct(F.transform(both, lambda a: a["id"]))) < F.size(both)
        status = F.when(F.col("_chain").isNull(), MISSING_PARENT).when(revisits, CYCLE).otherwise(F.col("_status"))
        longer = known.where("status is null").join(upper, "above", "left").select(
            "id", F.when(revisits, F.array_distinct(both)).otherwise(both).alias("chain"), status.alias("status"), F.when(status.isNull(), F.col("_above")).alias("above"))
        known = cut_lineage(known.where("status is not null").union(longer))
    return known.select("id", "status", "chain")


def walk_chains(nodes: DataFrame, start_ids: DataFrame | None = None) -> Chains:
    """Chains of all non-organization nodes, or of those whose id is in the column ``projectid`` of ``start_ids``."""
    above = sized_side(_chains_of_parents(nodes))
    starts = nodes.where(F.col("node_type") != "organization")
    if start_ids is not None:
        starts = starts.join(sized_side(start_ids.select(F.col("projectid").alias("node_id")).distinct()), "node_id", "left_semi")
    # On a cycle, the chain of a node's parent leads back to the node.
    chain = F.coalesce(F.filter("chain", lambda a: a["id"] != F.col("node_id")), F.array().cast(above.schema["chain"].dataType))
    return Chains(cut_lineage(starts.join(above, F.col("parent_id") == F.col("id"), "left").select(
        F.col("node_id").alias("start_id"), F.col("node_type").alias("start_type"),
        F.coalesce("status", F.lit(MISSING_PARENT)).alias("status"), chain.alias("chain"))))


def project_outcomes(chains: Chains) -> DataFrame:
    """Per project node: ``projectid``, ``resolved`` flag, ``reason`` when not, org and depth."""
    o = chains.outcome.where(F.col("start_type") == "project")
    resolved = (F.col("status") == RESOLVED) & F.col("via_folders")
    return o.select(
        F.col("start_id").alias("projectid"), resolved.alias("resolved"),
        F.when(resolved, F.lit(None).cast("string"))
        .when(F.col("status") == RESOLVED, F.lit(MISSING_PARENT))
        .otherwise(F.col("status")).alias("reason"),
        F.when(resolved, F.col("org_id")).alias("org_id"),
        F.when(resolved, F.col("depth").cast("int")).alias("depth"))


def _resolved_paths(chains: Chains) -> DataFrame:
    """Paths of resolved projects only, with ``org`` (the organization) and the chain up to it as ``folders``."""
    n = F.size("chain")
    folders = F.slice("chain", 1, F.greatest(n - 1, F.lit(0)))
    return (chains.paths.where((F.col("start_type") == "project") & (F.col("status") == RESOLVED))
            .where(F.forall(folders, lambda a: a["type"] == "folder"))
            .withColumns({"org": F.get("chain", n - 1), "folders": folders}))


def project_ancestors(chains: Chains) -> DataFrame:
    """Every ancestor of every resolved project, leaf first (pos 1 is the parent)."""
    return Chains(_resolved_paths(chains)).steps.select(
        F.col("start_id").alias("projectid"), F.col("pos").cast("int").alias("pos"),
        "ancestor_type", "ancestor_id")


def resolved_projects(chains: Chains) -> DataFrame:
    """One row per resolved project: ``projectid``, org id and name, depth and root-first
    folder list ``folders`` (array of struct<level, id, name>)."""
    folders = F.transform(F.reverse("folders"), lambda a, i: F.struct(
        (i + 1).cast("bigint").alias("level"), a["id"].alias("id"), a["name"].alias("name")))
    return _resolved_paths(chains).select(
        F.col("start_id").alias("projectid"), F.col("org.id").alias("org_id"), F.col("org.name").alias("org_name"),
        F.size("folders").alias("depth"), folders.alias("folders"))


def lineage_paths(nodes_or_chains) -> DataFrame:
    """Root-first id path (``/org/f1/f2``, no trailing slash) and folder-name path per project."""
    chains = nodes_or_chains if isinstance(nodes_or_chains, Chains) else walk_chains(nodes_or_chains)
    r = resolved_projects(chains)
    id_path = F.concat(F.lit("/"), F.array_join(
        F.concat(F.array(F.col("org_id")), F.transform("folders", lambda f: f["id"])), "/"))
    name_path = F.array_join(F.transform("folders", lambda f: F.concat(F.lit("/"), f["name"])), "")
    return r.select("projectid", F.col("org_id").alias("organization_id"),
                    F.col("org_name").alias("organization_name"), "depth",
                    id_path.alias("id_path"), name_path.alias("name_path"))


def build_folder_structure(resolved: DataFrame) -> DataFrame:
    """Nested folder list per project, root first, levels numbered from 1."""
    return resolved.select(
        "projectid", F.col("org_name").alias("organization_name"),
        F.transform("folders", lambda f: F.struct(f["name"].alias("folder_name"),
                                                  f["level"].alias("folder_level")))
        .cast(FOLDER_STRUCTURE).alias("folder_structure"))


def parse_folder_json(text) -> F.Column:
    """Folder list given as JSON text (``[{"folder_name": ..., "folder_level": ...}, ...]``) as a
    nested folder structure. Levels may be written as numbers or strings; a level that is not
    a whole number becomes NULL, and names keep quotes, braces and commas intact."""
    col = F.col(text) if isinstance(text, str) else text
    raw = F.from_json(col, "array<struct<folder_name:string,folder_level:string>>")
    return F.transform(raw, lambda e: F.struct(
        e["folder_name"].alias("folder_name"),
        e["folder_level"].try_cast("bigint").alias("folder_level"))).cast(FOLDER_STRUCTURE)


def lookup_names(ids: DataFrame, id_col: str, nodes: DataFrame, node_type: str, name_col: str) -> DataFrame:
    """Left join display names of one node type (folder or organization) onto an id column."""
    names = nodes.where(F.col("node_type") == node_type).select(
        F.col("node_id").alias("_lid"), F.col("display_name").alias(name_col))
    return ids.join(names, ids[id_col] == names["_lid"], "left").drop("_lid")


def lookup_folder_names(ids: DataFrame, id_col: str, nodes: DataFrame, name_col: str = "folder_name") -> DataFrame:
    """Adds each folder id's display name (NULL when the id is not a folder of the tree)."""
    return lookup_names(ids, id_col, nodes, "folder", name_col)


def lookup_org_names(ids: DataFrame, id_col: str, nodes: DataFrame, name_col: str = "organization_name") -> DataFrame:
    """Adds each organization id's display name (NULL when the id is not an organization)."""
    return lookup_names(ids, id_col, nodes, "organization", name_col)


# ---------------------------------------------------------------- tree reports


def folder_descendant_closure(chains: Chains) -> DataFrame:
    """Every (ancestor, descendant) pair with its distance, for all nodes reachable upward."""
    return chains.steps.select(
        "ancestor_id", "ancestor_type", F.col("start_id").alias("descendant_id"),
        F.col("start_type").alias("descendant_type"), F.col("pos").cast("int").alias("distance"))


def broken_tree_nodes(chains: Chains) -> DataFrame:
    """Non-organization nodes whose chain never reaches an organization, with the reason."""
    return (chains.outcome.where(F.col("status") != RESOLVED)
            .select(F.col("start_id").alias("node_id"), F.col("start_type").alias("node_type"),
                    F.col("status").alias("reason")))


def folder_subtree_project_counts(nodes: DataFrame, chains: Chains) -> DataFrame:
    """Projects directly in and anywhere below each organization and folder."""
    containers = nodes.where(F.col("node_type").isin("organization", "folder")).select(
        "node_id", "node_type")
    direct = (nodes.where(F.col("node_type") == "project")
              .groupBy(F.col("parent_id").alias("node_id"))
              .agg(F.count(F.lit(1)).alias("direct_projects")))
    below = (chains.steps.where(F.col("start_type") == "project")
             .groupBy(F.col("ancestor_id").alias("node_id"))
             .agg(F.count_distinct("start_id").alias("all_projects")))
    return (containers.join(direct, "node_id", "left").join(below, "node_id", "left")
            .select("node_id", "node_type",
                    F.coalesce("direct_projects", F.lit(0)).cast("bigint").alias("direct_projects"),
                    F.coalesce("all_projects", F.lit(0)).cast("bigint").alias("all_projects")))


def hierarchy_depth_profile(chains: Chains) -> DataFrame:
    """Resolved projects per organization and folder depth."""
    return (project_outcomes(chains).where("resolved")
            .groupBy(F.col("org_id").alias("organization_id"), "depth")
            .agg(F.count(F.lit(1)).alias("projects")))


# ---------------------------------------------------------------- requests and refresh


def requested_ids(lines: DataFrame, column: str = "line") -> DataFrame:
    """Project ids from raw request lines: trimmed (tabs too), blanks dropped, each once."""
    return (lines.select(blank_to_null(F.col(column)).alias("projectid"))
            .where(F.col("projectid").isNotNull()).distinct())


def unresolved_projects(requested: DataFrame, nodes: DataFrame, chains: Chains) -> DataFrame:
    """Requested ids that do not resolve: ``not_found``, ``missing_parent`` or ``cycle``."""
    outcome = project_outcomes(chains).select(F.col("projectid").alias("_pid"), "resolved", "reason")
    j = requested.join(outcome, requested["projectid"] == outcome["_pid"], "left")
    return (j.where(~F.coalesce(F.col("resolved"), F.lit(False)))
            .select("projectid", F.coalesce(F.col("reason"), F.lit(NOT_FOUND)).alias("reason")))


def delete_projects(hierarchy: DataFrame, ids) -> DataFrame:
    """Every stored row except those of the given projects (list or DataFrame of ``projectid``)."""
    if isinstance(ids, DataFrame):
        drop = ids.select(F.col("projectid").alias("_drop")).distinct()
    else:
        spark = hierarchy.sparkSession
        drop = spark.createDataFrame([(i,) for i in dict.fromkeys(ids)], "_drop string")
    return hierarchy.join(drop, hierarchy["projectid"] == drop["_drop"], "left_anti")


def upsert_hierarchy(hierarchy: DataFrame, fresh: DataFrame) -> DataFrame:
    """Replace the stored rows of every project in ``fresh`` and keep all others unchanged."""
    kept = delete_projects(hierarchy, fresh.select("projectid"))
    return kept.unionByName(fresh.select(*hierarchy.columns))


def stamp_audit(rows: DataFrame, user, ts) -> DataFrame:
    """Adds ``create_user`` and ``create_timestamp`` (literals or columns, e.g. ``session_user()``)."""
    u = user if not isinstance(user, str) else F.lit(user)
    t = ts if hasattr(ts, "alias") and not isinstance(ts, str) else F.lit(ts).cast("timestamp")
    return rows.withColumns({"create_user": u.cast("string"), "create_timestamp": t})


def refresh_changes(hierarchy: DataFrame, fresh: DataFrame) -> DataFrame:
    """What a refresh does to each project it resolves: ``inserted`` (no stored row),
    ``unchanged`` (every stored row has the same organization and folder list) or ``updated``,
    with the number of stored rows it replaces and the new organization and folder names."""
    stored = hierarchy.select(
        F.col("projectid").alias("_pid"),
        F.struct(F.col("organization_name").alias("o"), F.col("folder_structure").alias("f")).alias("_row"))
    per_project = stored.groupBy("_pid").agg(F.count(F.lit(1)).alias("stored_rows"),
                                             F.collect_set("_row").alias("_rows"))
    new_row = F.struct(F.col("organization_name").alias("o"), F.col("folder_structure").alias("f"))
    j = fresh.join(per_project, fresh["projectid"] == per_project["_pid"], "left")
    same = F.forall("_rows", lambda r: (r["o"].eqNullSafe(new_row["o"])) & (r["f"].eqNullSafe(new_row["f"])))
    change = (F.when(F.col("_pid").isNull(), F.lit("inserted"))
              .when(same, F.lit("unchanged")).otherwise(F.lit("updated")))
    return j.select("projectid", change.alias("change"),
                    F.coalesce("stored_rows", F.lit(0)).cast("bigint").alias("stored_rows"),
                    F.col("organization_name").alias("new_org"),
                    F.transform("folder_structure", lambda f: f["folder_name"]).alias("new_folders"))


def _snapshot_entries(hierarchy: DataFrame) -> DataFrame:
    """Distinct (projectid, organization_name, folders) with folder names in level order."""
    named = F.filter(F.coalesce("folder_structure", F.array().cast(FOLDER_STRUCTURE)),
                     lambda e: e.isNotNull() & e["folder_name"].isNotNull())
    ordered = F.sort_array(F.transform(named, lambda e: F.struct(e["folder_level"].alias("l"), e["folder_name"].alias("n"))))
    return hierarchy.select("projectid", "organization_name", F.transform(ordered, lambda e: e["n"]).alias("folders")).distinct()


def snapshot_diff(earlier: DataFrame, later: DataFrame) -> DataFrame:
    """Entries that only one of two hierarchy snapshots holds.

    ``snapshot`` names the one that holds it; ``change`` is ``added`` or ``removed`` if the other has
    no row of that project, else ``changed``. One aggregation over both snapshots finds the entries, a
    second one the projects.
    """
    both = (_snapshot_entries(earlier).withColumn("_later", F.lit(0))
            .unionByName(_snapshot_entries(later).withColumn("_later", F.lit(1))))
    single = (both.groupBy("projectid", "organization_name", "folders")
              .agg(F.count("*").alias("_n"), F.max("_later").alias("_later")).where("_n = 1"))
    known = both.groupBy(F.col("projectid").alias("_pid")).agg(F.count_distinct("_later").alias("_in"))
    change = F.when(F.col("_in") == 2, "changed").when(F.col("_later") == 1, "added").otherwise("removed")
    return single.join(known, F.col("projectid").eqNullSafe(F.col("_pid"))).select(
        "projectid", F.when(F.col("_later") == 1, "later").otherwise("earlier").alias("snapshot"), change.alias("change"),
        "organization_name", "folders")


def stale_hierarchy_rows(hierarchy: DataFrame, chains: Chains) -> DataFrame:
    """Stored rows of resolved projects whose organization name or folder names have changed."""
    current = resolved_projects(chains).select(
        F.col("projectid").alias("_pid"), F.col("org_name").alias("current_org"),
        F.transform("folders", lambda f: f["name"]).alias("current_folders"))
    fs = F.coalesce(F.col("folder_structure"), F.array().cast(FOLDER_STRUCTURE))
    kept = F.filter(fs, lambda e: e.isNotNull() & e["folder_name"].isNotNull())
    by_level = F.transform(kept, lambda e: F.struct(e["folder_level"].alias("l"),
                                                    e["folder_name"].alias("n")))
    stored = F.transform(F.array_sort(by_level), lambda e: e["n"])
    h = hierarchy.select("projectid", "create_timestamp",
                         F.col("organization_name").alias("stored_org"), stored.alias("stored_folders"))
    j = h.join(current, h["projectid"] == current["_pid"])
    changed = ~(F.col("stored_org").eqNullSafe(F.col("current_org"))
                & F.col("stored_folders").eqNullSafe(F.col("current_folders")))
    return j.where(changed).select("projectid", "create_timestamp", "stored_org", "current_org",
                                   "stored_folders", "current_folders")


# ---------------------------------------------------------------- saved lookup responses

ANCESTRY_SCHEMA = ("struct<ancestor:array<struct<resourceId:struct<type:string,id:string>>>,"
                   "error:struct<code:bigint,message:string,status:string>>")


def parse_ancestry_responses(responses: DataFrame) -> DataFrame:
    """Every response parsed: ``response`` becomes ``ancestors`` (array of struct<type, id>, leaf first) and
    ``parse_status`` (ok, error_response, unparsable)."""
    # As the only element of an array, a body with text before or after the JSON does not parse.
    parsed = responses.withColumn("_all", F.from_json(
        F.concat(F.lit("["), "response", F.lit("]")), f"array<{ANCESTRY_SCHEMA}>")).withColumn("_j", F.when(F.size("_all") == 1, F.get("_all", F.lit(0))))
    anc = F.transform(F.col("_j.ancestor"), lambda a: F.struct(a["resourceId"]["type"].alias("type"),
                                                               a["resourceId"]["id"].alias("id")))
    status = (F.when(F.col("_j.ancestor").isNotNull(), "ok")
              .when(F.col("_j.error").isNotNull(), "error_response")
              .otherwise("unparsable"))
    return parsed.select(*[c for c in responses.columns if c != "response"], anc.alias("ancestors"), status.alias("parse_status"))


def scan_ancestry_responses(responses: DataFrame) -> DataFrame:
    """The latest response per project, parsed: ``projectid``, ``fetched_at``, ``ancestors``, ``parse_status``."""
    return parse_ancestry_responses(responses.groupBy("projectid").agg(
        F.max("fetched_at").alias("fetched_at"), F.max_by("response", "fetched_at").alias("response")))


def flatten_ancestors(parsed: DataFrame, key: str = "projectid") -> DataFrame:
    """One row per listed ancestor: the response's ``key``, ``pos`` (0 = the project), ``type``, ``id``
    and ``listed`` (the length of the project's list)."""
    return parsed.where(F.col("parse_status") == "ok").select(
        key, F.size("ancestors").alias("listed"), F.posexplode("ancestors").alias("pos", "a")).select(
        key, "pos", F.col("a.type").alias("type"), F.col("a.id").alias("id"), "listed")


def resolve_from_responses(parsed: DataFrame, nodes: DataFrame, key: str = "projectid") -> tuple[DataFrame, DataFrame]:
    """Resolved rows and failure reasons from parsed ancestry responses, one response per ``key``.

    A response resolves when it lists the project itself first, an organization last and only
    folders between, and every listed folder and the organization is a node of the tree.
    Returns ``(resolved, failures)``: resolved has the key, ``organization_name`` and
    ``folder_structure``; failures has the key and ``reason``.
    """
    ok = parsed.where(F.col("parse_status") == "ok")
    n = F.size("ancestors")
    last = F.get(F.col("ancestors"), n - 1)
    first = F.get(F.col("ancestors"), 0)
    middle_ok = F.forall(F.slice("ancestors", 2, F.greatest(n - 2, F.lit(0))),
                         lambda a: a["type"] == "folder")
    shape_ok = ((n >= 2) & (first["type"] == "project") & (first["id"] == F.col("projectid"))
                & (last["type"] == "organization") & middle_ok)
    shaped = ok.withColumn("_shape_ok", F.coalesce(shape_ok, F.lit(False)))

    listed = flatten_ancestors(shaped.where("_shape_ok"), key).where(F.col("pos") > 0)
    names = nodes.select(F.col("node_id").alias("_id"), F.col("display_name").alias("_name"))
    looked = listed.join(names, F.col("id") == F.col("_id"), "left")
    per_project = looked.groupBy(key).agg(
        F.count_if(F.col("_id").isNull()).alias("_missing"),
        F.max(F.when(F.col("type") == "organization", F.col("_name"))).alias("organization_name"),
        F.array_sort(F.collect_list(F.when(F.col("type") == "folder", F.struct(
            (F.col("listed") - 1 - F.col("pos")).cast("bigint").alias("folder_level"),
            F.col("_name").alias("folder_name"))))).alias("_folders"))
    resolved = per_project.where(F.col("_missing") == 0).select(
        key, "organization_name",
        F.transform("_folders", lambda f: F.struct(f["folder_name"].alias("folder_name"),
                                                   f["folder_level"].alias("folder_level")))
        .cast(FOLDER_STRUCTURE).alias("folder_structure"))
    failures = (parsed.join(per_project.where(F.col("_missing") == 0).select(key), key, "left_anti")
                .join(shaped.select(key, "_shape_ok"), key, "left")
                .select(key,
                        F.when(F.col("parse_status") != "ok", F.col("parse_status"))
                        .when(~F.col("_shape_ok"), F.lit("invalid_chain"))
                        .otherwise(F.lit("unknown_node")).alias("reason")))
    return resolved, failures

