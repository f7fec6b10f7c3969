"""Detect schema drift between API payloads and the declared schemas."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    is_variant_null,
    isnull,
    posexplode_outer,
)
from pyspark.sql.types import MapType, VariantType

from forgelake.functions.measures import total
from forgelake.functions.payloads import parse_json_object
from forgelake.ingest.entities import ENTITIES
from forgelake.operators.frames import union_all, union_with_source_tag
from forgelake.sources.schemas import TEXT
from forgelake.sources.storage import materialize
from forgelake.sources.tables import create_local_df, read_table


def payload_key_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the well-formed records containing each top-level JSON key, per entity.

    Parsing with a declared schema silently ignores new keys and fills in missing ones. A key that
    is not `declared` indicates dropped data. A declared key with a low `present_share` indicates
    a column of mostly nulls or defaults, such as pull request sizes all classified as `small`.
    """
    api_dfs = {
        entity.name: read_table(spark, data_dir, entity.api_table)
        for entity in ENTITIES
    }
    fields = parse_json_object("payload", MapType(TEXT, VariantType()))
    observed_keys_df = materialize(
        union_with_source_tag(api_dfs, "entity")
        .select("entity", fields.alias("fields"))
        .dropna()
        .select(
            "entity", posexplode_outer("fields").alias("place", "json_key", "value")
        )
        .groupBy("entity", "json_key")
        .agg(
            count("*").alias("present"),
            count_if(is_variant_null("value")).alias("nulls"),
            # Count each record once: under its first key, or under a null key if it is empty.
            count_if(isnull("place") | (col("place") == 0)).alias("first_in"),
        ),
        "keys",
    )
    declared_keys_df = create_local_df(
        spark,
        [
            (entity.name, key, True)
            for entity in ENTITIES
            for key in entity.record_schema.names
        ],
        "entity string, json_key string, declared boolean",
    )
    record_counts_df = observed_keys_df.groupBy("entity").agg(
        F.sum("first_in").alias("records")
    )
    return (
        union_all([observed_keys_df.dropna(), declared_keys_df])
        .groupBy("entity", "json_key")
        .agg(
            (count("declared") > 0).alias("declared"),
            total("present").alias("records_with_key"),
            total("nulls").alias("null_values"),
        )
        .join(record_counts_df, "entity", "left")
        .withColumn("present_share", col("records_with_key") / col("records"))
        .drop("records")
    )
