"""Exact top-k search by inner product.

Vectors are cut into shards by descending length and the stated queries into blocks; a block meets a
shard in a task group of bounded size. All queries search the longest vectors first. A query goes on to
another shard only if that shard's longest vector could still score enough, and vectors are sent to a block
only if one of its queries does. Inside a group, candidates are processed by descending length as well.
Vectors are rotated onto the singular vectors of the data, which puts most of an inner product
into the first coordinates; their partial sum plus the Cauchy-Schwarz bound on the rest rules out
most candidates, and only the others get an exact integer inner product.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from canopy.operators.joins import sized_side
from canopy.sinks.tables import cut_lineage

SHARD_VECTORS, BLOCK_QUERIES = 16384, 1024
#: Candidates scored at a time within a task group.
STEP = 1024


def quantized(vectors: DataFrame, scale: int = 256) -> DataFrame:
    """(vec_id, values): components as ``floor(scale * x)``; rows without an id, without a vector,
    or with a null or non-finite component are left out."""
    sound = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    return (vectors.where(F.col("vec_id").isNotNull() & sound)
            .select(F.col("vec_id").cast("long"), F.transform("embedding", lambda x: F.floor(F.lit(scale) * x.cast("double"))).alias("values")))


def _matrix(values: pa.ChunkedArray, dim: int) -> np.ndarray:
    """Lists of integers as matrix rows; a missing component counts as 0."""
    lists = values.combine_chunks()
    sizes = np.diff(lists.offsets.to_numpy())
    out = np.zeros((len(lists), dim), dtype=np.int64)
    row = np.repeat(np.arange(len(lists)), sizes)
    out[row, np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes)] = lists.flatten().to_numpy()
    return out


def _rotation(vectors: DataFrame, dim: int) -> np.ndarray:
    """The data's singular vectors as columns, strongest first, from the sum of outer products."""
    def products(batches):
        total = np.zeros((dim, dim))
        for batch in batches:
            rows = _matrix(pa.chunked_array([batch.column("values")]), dim).astype(float)
            total += rows.T @ rows
        yield pa.record_batch({"at": np.arange(dim * dim), "value": total.ravel()})

    cells = vectors.mapInArrow(products, "at long, value double").groupBy("at").agg(F.sum("value").alias("value")).toPandas()
    gram = np.zeros(dim * dim)
    gram[cells["at"].to_numpy()] = cells["value"].to_numpy()
    return np.linalg.eigh(gram.reshape(dim, dim))[1][:, ::-1]


def _search(rotation: np.ndarray, k: int, head: int):
    dim = len(rotation)

    def run(queries: pa.Table, shard: pa.Table) -> pa.Table:
        q_ids, q = queries["vec_id"].to_numpy(), _matrix(queries["values"], dim)
        c_ids, c = shard["vec_id"].to_numpy(), _matrix(shard["values"], dim)
        order = np.argsort(-np.linalg.norm(c.astype(float), axis=1), kind="stable")
        c_ids, c = c_ids[order], c[order]
        q_turned, c_turned = q @ rotation, c @ rotation
        q_rest, c_rest = (np.linalg.norm(x[:, head:], axis=1) for x in (q_turned, c_turned))
        q_size, c_size = (np.linalg.norm(x, axis=1) for x in (q_turned, c_turned))
        slack = 1e-9 * (1 + q_size[:, None] * (c_size.max() if len(c) else 0))  # covers rounding
        to_reach = queries["least"].to_numpy()
        scores = np.full((len(q), k), np.iinfo(np.int64).min)
        ids = np.full((len(q), k), np.iinfo(np.int64).max)
        for at in range(0, len(c), STEP):
            least = np.maximum(scores[:, -1], to_reach)
            live = np.flatnonzero(q_size * c_size[at] + slack[:, 0] >= least)  # no later vector is longer
            if len(live) == 0:
                break
            part = slice(at, at + STEP)
            bound = q_turned[live, :head] @ c_turned[part, :head].T + np.outer(q_rest[live], c_rest[part]) + slack[live]
            row, column = np.nonzero((bound >= least[live, None]) & (q_ids[live, None] != c_ids[None, part]))
            exact = np.einsum("ij,ij->i", q[live[row]], c[at + column])
            for i in np.unique(row):
                own = slice(*np.searchsorted(row, [i, i + 1]))
                all_scores = np.concatenate([scores[live[i]], exact[own]])
                all_ids = np.concatenate([ids[live[i]], c_ids[at + column[own]]])
                best = np.lexsort((all_ids, ~all_scores))[:k]  # ~x sorts as -x and cannot overflow
                scores[live[i]], ids[live[i]] = all_scores[best], all_ids[best]
        found = scores > np.iinfo(np.int64).min
        row = np.nonzero(found)[0]
        return pa.table({"query_id": q_ids[row], "query_mark": queries["mark"].to_numpy()[row], "vec_id": ids[found], "score": scores[found]})

    return run


def further_shards(queries: DataFrame, found: DataFrame, longest: np.ndarray, k: int) -> DataFrame:
    """``queries`` once for every ``shard`` after the first that can still add to what was ``found`` in that one.

    ``longest`` holds the length of each shard's longest vector, in descending order. ``least`` becomes the
    score that a query's further results have to reach, if ``k`` were found.
    """
    def count(sizes: pa.Array, least: pa.Array) -> pa.Array:
        size, score = sizes.to_numpy(), least.to_numpy().astype(float)
        length = np.divide(score, size, out=np.where(score > 0, np.inf, -1), where=size > 0)  # by Cauchy-Schwarz
        return pa.array(np.searchsorted(-longest, -length * (1 - 1e-9), side="right"), pa.int32())

    reached = found.groupBy(F.col("query_id").alias("vec_id"), F.col("query_mark").alias("mark")).agg(
        F.when(F.count("*") >= k, F.min("score")).alias("reached"))
    return (queries.join(reached, ["vec_id", "mark"], "left").withColumn("least", F.coalesce("reached", "least"))
            .withColumn("shards", F.arrow_udf(count, "int")("size", "least")).where("shards > 1")
            .withColumn("shard", F.explode(F.expr("sequence(1, shards - 1)"))).drop("reached", "shards"))


def top_inner_products(vectors: DataFrame, is_query: str, k: int = 5, scale: int = 256) -> DataFrame:
    """For each row that the SQL condition ``is_query`` picks, the ``k`` best other rows:
    ``query_id, rank, vec_id, score``.

    Scores are inner products of the components as ``floor(scale * x)``; ties go to the smaller
    vec_id, and fewer than ``k`` rows are returned if there are no more. Shorter vectors count as
    filled up with zeros. Rows that share the query's id are never its results; a repeated query
    row gives one result, a repeated candidate one for each row. ``vectors`` has ``vec_id, embedding``.
    """
    sound = cut_lineage(quantized(vectors, scale))
    n, dim = sound.agg(F.count("*"), F.max(F.size("values"))).first()
    if not n or not dim:
        return sound.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    size = F.sqrt(F.aggregate("values", F.lit(0.0), lambda a, x: a + x.cast("double") * x))
    shards = cut_lineage(sound.withColumn("size", size).repartitionByRange(n // SHARD_VECTORS + 1, F.desc("size"), "vec_id")
                         .select("vec_id", "values", "size", F.spark_partition_id().alias("shard")))
    sizes = shards.groupBy("shard").agg(F.max("size").alias("size")).toPandas()  # a row per shard
    longest = np.zeros(sizes["shard"].max() + 1)
    longest[sizes["shard"]] = sizes["size"]
    longest = np.maximum.accumulate(longest[::-1])[::-1]  # also for ranges without rows
    queries = sound.where(is_query).withColumn("mark", F.xxhash64("values")).dropDuplicates(["vec_id", "mark"])
    n_blocks = queries.count() // BLOCK_QUERIES + 1
    queries = cut_lineage(queries.withColumns({
        "size": size, "least": F.lit(np.iinfo(np.int64).min).cast("long"), "block": F.pmod(F.xxhash64("vec_id"), F.lit(n_blocks)).cast("int")}))
    search = _search(_rotation(sound, dim), k, max(1, dim // 4))

    def results(wanted: DataFrame) -> DataFrame:
        vectors = (shards.join(sized_side(wanted.select("shard", "block").distinct()), "shard")
                   .select(*[F.col(c).alias(c) for c in ("shard", "block", "vec_id", "values")]))  # columns of its own, not those of ``wanted``
        return (wanted.groupBy("shard", "block").cogroup(vectors.groupBy("shard", "block"))
                .applyInArrow(search, "query_id long, query_mark long, vec_id long, score long"))

    found = results(queries.withColumn("shard", F.lit(0)))
    if len(longest) > 1:
        found = cut_lineage(found)
        found = found.union(results(further_shards(queries, found, longest, k)))
    best = Window.partitionBy("query_id", "query_mark").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
