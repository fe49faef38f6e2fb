"""Split a large group of sets without separating similar pairs, by prefix filtering (Xiao, Wang, Lin and Yu, 2008).

A group's shingles are ordered by descending frequency, and `reach` is a shingle's rank within one set. The rarest
shingle that two sets share has, in both, a rank of at least their overlap size. Sufficiently similar sets must
therefore share a shingle late in that order, and very common shingles, such as boilerplate, are ignored for sets
with enough text of their own. The cost is linear in the number of shingles, and pairs are never enumerated.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from waybill.llm.group_links import materialize_components
from waybill.llm.rows import broadcast_or_salted_join
from waybill.sources.storage import materialize

SHINGLE_KEY = ("group", "shingle")


def divide_by_prefixes(percent: int, members: DataFrame) -> DataFrame:
    """Assign members to smaller groups, each identified by one of its nodes, and drop those with no possible match.

    Each member has a `group`, a `node` that is in no other group, its distinct `shingles` and their count
    `n_shingles`. Two members of a group stay together if their Jaccard similarity is at least `percent` percent.
    """
    rank = F.col("reach")
    set_size = F.col("n_shingles")
    exploded = members.select(
        "group", "node", "n_shingles", F.explode("shingles").alias("shingle")
    )
    # Shingles unique to one set would sort last, so dropping them does not affect other ranks.
    shared_shingles = materialize(
        exploded.groupBy(*SHINGLE_KEY).count().filter("count > 1")
    )
    row_number = F.row_number().over(
        Window.partitionBy("node").orderBy(F.desc("count"), "shingle")
    )
    ranked = broadcast_or_salted_join(
        exploded, shared_shingles, SHINGLE_KEY
    ).withColumn("reach", row_number.cast("long"))
    # A match needs an overlap of `percent` of the larger set, and this higher fraction of the smaller set.
    in_short_prefix = ((100 + percent) * rank >= 2 * percent * set_size).alias(
        "suits_smaller"
    )
    prefixes = materialize(
        ranked.filter(100 * rank >= percent * set_size).select(
            *SHINGLE_KEY, "node", in_short_prefix
        )
    )
    hubs = materialize(
        prefixes.filter("suits_smaller")
        .groupBy(*SHINGLE_KEY)
        .agg(F.min("node").alias("hub"))
    )
    components = materialize_components(
        broadcast_or_salted_join(prefixes, hubs, SHINGLE_KEY)
        .filter("node != hub")
        .select("node", "hub")
    )
    return broadcast_or_salted_join(
        members.drop("group"), components.toDF("node", "group"), ["node"]
    )
