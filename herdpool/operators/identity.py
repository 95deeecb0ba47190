"""Entity resolution for animals across studies, based on transitively shared tags."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    trim,
    upper,
    when,
)

from herdpool.operators.components import connected_components
from herdpool.operators.measurements import select_distinct_rows
from herdpool.operators.skew import lookup_join
from herdpool.storage.scratch import materialize

_TAGS = ("ear_tag", "rfid")


def link_identities(animals: DataFrame) -> DataFrame:
    """Assign each animal row the lowest ``row_id`` in its connected component, linking by ear tag and RFID.

    Tags are trimmed and upper-cased before matching. Tags without a digit, such as "lost", are treated as
    free-text remarks and ignored.
    """
    normalised_tags = (
        when(col(tag).rlike("[0-9]"), upper(trim(tag))).alias(tag) for tag in _TAGS
    )
    animal_tags = rows = select_distinct_rows(animals, "study_seq", *normalised_tags)
    # Represent each tag by its lowest row id, so each row adds at most one edge however many rows share the tag.
    for tag in _TAGS:
        first_rows = animal_tags.groupBy(tag).agg(F.min("row_id").alias("first_row"))
        rows = (
            lookup_join(rows, first_rows, [tag])
            .withColumn(tag, col("first_row"))
            .drop("first_row")
        )
    rows = materialize(rows.withColumn("node", coalesce(*_TAGS, "row_id")))

    components = connected_components(rows.select(*_TAGS).dropna())
    members = lookup_join(rows, components, ["node"]).withColumn(
        "component", coalesce("component", "node")
    )
    identities = members.groupBy("component").agg(
        F.min("row_id").alias("identity_id"),
        count("*").alias("n_rows"),
        count_distinct("study_seq").alias("n_studies"),
    )
    return lookup_join(members, identities, ["component"]).select(
        "row_id", "identity_id", "n_rows", "n_studies"
    )
