"""From buckets of candidates to components of similar sets, without pairing up whole buckets.

Each member is first compared with one pivot, its bucket's most central member. That settles
groups of copies of any size with one comparison per copy. Later passes visit only the buckets that
still span several components. They draw pivots from outside the bucket's main component and
compare them only across components, until every bucket is used up. No link is lost that could
join two components.

A crowd that the first pivot does not settle, such as pages around one long common passage, is
bucketed anew by each member's rarest elements. Similar sets must share one of those, and its place
bounds their overlap (Xiao et al., "Efficient similarity joins for near duplicate detection", WWW
2008). Members with too much of their own then drop out without any comparison.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from smeltery.llm.steps import ScratchSpace
from smeltery.operators.components import connected_components
from smeltery.operators.joins import lookup_join
from smeltery.operators.ranking import top_per_key

# ``reach`` is the size of the largest set that the member could be linked with in this bucket.
_MEMBER = ["bucket", "node", "size", "reach", "merit"]
_CROWD = 24
_MAX_PIVOTS_PER_PASS = 1000


class SimilarSets:
    """Sets, as ``node`` and distinct ``elements``, that are linked from a Jaccard ``threshold``.

    Results can be read for as long as ``scratch`` is open.
    """

    def __init__(self, sets: DataFrame, threshold: Fraction, scratch: ScratchSpace):
        self._sets = sets
        self._keep = scratch.written
        self._part, self._whole = threshold.as_integer_ratio()

    def least_linked(self, buckets: DataFrame) -> DataFrame:
        """For each linked ``node``, the ``least`` node that links within buckets lead to.

        Args:
            buckets: ``bucket``, ``node``, its set's ``size``, and its ``merit`` as a pivot.
        """
        members = buckets.withColumn("reach", self._reach("size"))
        strangers = members.withColumns(
            {"label": F.col("node"), "is_outsider": F.lit(True)}
        )
        links, pivots = self._compare_with_pivots(strangers, quota=1)
        best_pivot = F.max(F.struct("merit", "pivot"))["pivot"]
        stars = self._keep(links.groupBy("node").agg(best_pivot.alias("component")))
        contested = self._contested(_exclude_pivots(members, pivots), stars)

        crowds = contested.filter(F.col("members") > _CROWD)
        if not crowds.isEmpty():
            labels = self._keep(
                crowds.selectExpr("node", "label AS component").distinct()
            )
            regrouped = self._contested(
                self._keep(self._by_rare_elements(labels)), labels
            )
            contested = contested.filter(F.col("members") <= _CROWD).unionByName(
                regrouped
            )

        components = self._settle(contested, links.select("node", "pivot"))
        least = self._keep(
            components.groupBy("component").agg(F.min("node").alias("least"))
        )
        return lookup_join(components, least, ["component"]).select("node", "least")

    def _settle(self, contested: DataFrame, known_links: DataFrame) -> DataFrame:
        """The components once all ``contested`` buckets are used up, with ever more pivots."""
        quota, components = _CROWD, None
        while not contested.isEmpty():
            links, pivots = self._compare_with_pivots(contested, quota)
            if components is None or not links.isEmpty():
                components = connected_components(
                    known_links.union(links.select("node", "pivot"))
                )
                known_links = components
            contested = contested.filter(F.col("outsiders") > quota)
            if not contested.isEmpty():
                contested = self._contested(
                    _exclude_pivots(contested, pivots), components
                )
            quota = min(8 * quota, _MAX_PIVOTS_PER_PASS)
        return connected_components(known_links) if components is None else components

    def _compare_with_pivots(
        self, members: DataFrame, quota: int
    ) -> tuple[DataFrame, DataFrame]:
        """The confirmed links of each bucket's best ``quota`` outsiders, and those pivots."""
        order = [F.desc("merit"), F.desc("node")]
        best = top_per_key(
            members.filter("is_outsider"), ["bucket"], order, quota, "rank"
        )
        pivots = self._keep(
            best.select("bucket", F.struct(*_MEMBER[1:], "label").alias("pivot"))
        )
        pairs = self._keep(
            lookup_join(members, pivots, ["bucket"], "inner")
            .filter(
                "label != pivot.label AND size <= pivot.reach AND pivot.size <= reach"
            )
            # Of two pivots, only the better one compares itself with the other.
            .filter("NOT is_outsider OR (merit, node) < (pivot.merit, pivot.node)")
            .groupBy("node", F.col("pivot.node").alias("pivot"))
            .agg(F.max("pivot.merit").alias("merit"))
        )
        # Renamed alike, the two uses of the sets share one shuffle.
        with_sets = lookup_join(
            pairs.join(
                self._sets.toDF("own", "own_elements"), F.col("node") == F.col("own")
            ),
            self._sets.toDF("pivot", "pivot_elements"),
            ["pivot"],
            "inner",
            skewed_like=pairs,
        )
        common = F.size(F.array_intersect("own_elements", "pivot_elements")).cast(
            "long"
        )
        sizes = F.size("own_elements").cast("long") + F.size("pivot_elements")
        linked = with_sets.filter(
            common * (self._whole + self._part) >= sizes * self._part
        )
        return self._keep(linked.select(*pairs.columns)), pivots

    def _contested(self, members: DataFrame, components: DataFrame) -> DataFrame:
        """The members of the buckets that span several components, each with its ``label``."""
        labelled = self._keep(
            members.join(components, "node", "left").select(
                *_MEMBER, F.coalesce("component", "node").alias("label")
            )
        )
        buckets = self._keep(
            labelled.groupBy("bucket", "label")
            .agg(F.count("*").alias("count"), F.min("size").alias("size"))
            .groupBy("bucket")
            .agg(
                F.sum("count").alias("members"),
                (F.sum("count") - F.max("count")).alias("outsiders"),
                F.max(F.struct("count", "label"))["label"].alias("main_label"),
                F.min("size").alias("least_size"),
            )
            .filter("outsiders > 0")
        )
        return self._keep(
            lookup_join(labelled, buckets, ["bucket"], "inner")
            .filter("reach >= least_size")
            .withColumn("is_outsider", F.col("label") != F.col("main_label"))
            .drop("main_label", "least_size")
        )

    def _by_rare_elements(self, nodes: DataFrame) -> DataFrame:
        """``nodes`` as members of one bucket for each element that could be a link's rarest."""
        elements = self._keep(
            self._sets.join(nodes, "node", "left_semi").select(
                "node",
                F.size("elements").cast("long").alias("size"),
                F.explode("elements").alias("bucket"),
            )
        )
        shared = self._keep(elements.groupBy("bucket").count().filter("count > 1"))
        commonest_first = Window.partitionBy("node").orderBy(F.desc("count"), "bucket")
        return (
            lookup_join(elements, shared, ["bucket"], "inner")
            .withColumn("overlap", F.row_number().over(commonest_first).cast("long"))
            .filter(F.col("overlap") * self._whole >= F.col("size") * self._part)
            .withColumn("reach", self._reach("overlap"))
            .withColumn("merit", F.col("reach") - F.col("size"))
            .select(*_MEMBER)
        )

    def _reach(self, overlap: str) -> Column:
        """The largest set that one of ``size`` is linked with if they share ``overlap``."""
        return F.expr(f"{overlap} * {self._whole + self._part} DIV {self._part} - size")


def _exclude_pivots(members: DataFrame, pivots: DataFrame) -> DataFrame:
    return members.join(
        pivots.select("bucket", "pivot.node"), ["bucket", "node"], "left_anti"
    )
