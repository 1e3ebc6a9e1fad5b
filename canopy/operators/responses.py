"""Fields that saved ancestry responses carry, so that changes of the lookup service are noticed.

The hierarchy refresh reads a fixed set of fields. Here a response is kept whole as a VARIANT value, whatever
it holds, and taken apart level by level.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from canopy.sinks.tables import cut_lineage

#: Fields that the hierarchy refresh reads; ``[]`` stands for the elements of a list.
USED_FIELDS = ["ancestor", "ancestor[]", "ancestor[].resourceId", "ancestor[].resourceId.id", "ancestor[].resourceId.type",
               "error", "error.code", "error.message", "error.status"]


def _kind(value: Column) -> Column:
    """JSON's name for the type of a VARIANT value."""
    schema = F.schema_of_variant(value)
    return (F.when(schema.startswith("OBJECT"), "object").when(schema.startswith("ARRAY"), "array").when(schema == "STRING", "string")
            .when(schema == "BOOLEAN", "boolean").when(schema == "VOID", "null").otherwise("number"))


def response_values(responses: DataFrame) -> DataFrame:
    """``responses`` with ``body``, the response as a VARIANT value: NULL if it is no JSON or repeats a key."""
    # As the only element of a list, a body with text before or after the JSON does not parse.
    alone = F.try_parse_json(F.concat(F.lit("["), "response", F.lit("]")))
    only, second = (F.try_variant_get(alone, f"$[{i}]", "variant") for i in (0, 1))
    return responses.withColumn("body", F.when(second.isNull(), only))


def response_fields(responses: DataFrame) -> DataFrame:
    """One row per field and type found: ``field, type, used, responses, first_seen, last_seen``.

    ``field`` is the path of keys, ``used`` tells whether the hierarchy refresh reads it, and ``responses``
    counts the responses that hold it, equal ones each. Responses that are no JSON have a NULL field and the type
    ``unparsable``; NULL responses are not counted. Each level of nesting is one more pass over what is left to open.
    """
    spark = responses.sparkSession
    bodies = cut_lineage(response_values(responses.where("response is not null")).select(
        F.monotonically_increasing_id().alias("no"), "fetched_at", "body"))
    seen = [F.count("*").alias("responses"), F.min("fetched_at").alias("first_seen"), F.max("fetched_at").alias("last_seen")]
    found = bodies.where("body is null").select(F.lit(None).cast("string").alias("field"), F.lit("unparsable").alias("type"), "no", "fetched_at")
    level = bodies.where("body is not null").select("no", "fetched_at", F.lit("").alias("field"), F.col("body").alias("holder"), _kind(F.col("body")).alias("type"))
    counts = found.groupBy("field", "type").agg(*seen)
    while True:
        holders = level.where("type in ('object', 'array')")
        inside = holders.select("no", "fetched_at", F.col("field").alias("parent"), "holder").lateralJoin(
            spark.tvf.variant_explode(F.col("holder").outer()))
        path = F.when(F.col("key").isNull(), F.concat("parent", F.lit("[]"))).otherwise(F.concat_ws(".", F.nullif("parent", F.lit("")), "key"))
        level = cut_lineage(inside.select("no", "fetched_at", path.alias("field"), F.col("value").alias("holder"), _kind(F.col("value")).alias("type")))
        if level.isEmpty():
            break
        counts = counts.union(level.groupBy("field", "type", "no").agg(F.first("fetched_at").alias("fetched_at")).groupBy("field", "type").agg(*seen))
    return counts.select("field", "type", F.coalesce(F.col("field").isin(USED_FIELDS), F.lit(False)).alias("used"), "responses", "first_seen", "last_seen")
