"""An exact Jaccard self-join on word shingles, with set-relation skipping (Wang, Qin, Lin, Zhang and Chang, 2017).

1. Identical shingle sets are deduplicated.
2. A set that matches a central, very similar set becomes its follower and is delta-encoded against that leader. A
   leader and its followers form a family, so any number of near duplicates takes a single entry in a posting list.
3. The rarest shingles of each family go into an inverted index. Its posting lists are probed in blocks by size and
   position, most of which are skipped (`shingle_sets.probe_inverted_index`).
4. For each candidate pair of families, only the leaders' overlap is computed. The followers' matches are derived from
   that overlap and their deltas (`shingle_sets.derived_answers`). The same applies within a family, except in its
   core: members so close to the leader that any two of them are guaranteed to match.

Shingle frequencies and leader selection affect only performance, never the result. Long posting lists are split into
tiles and large families into packs, so no task holds either in full, and matches are counted rather than enumerated.
"""

from __future__ import annotations

from fractions import Fraction
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    every,
    explode,
    floor,
    greatest,
    isnull,
    least,
    lit,
    log2,
    max_by,
    min_by,
    monotonically_increasing_id,
    pmod,
    posexplode,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from touchline.functions.dates import floor_div
from touchline.llm import shingle_sets
from touchline.llm.frames import (
    map_slices,
    apply_text_udf,
    row_key,
    unique_column_name,
    sanitize_text,
)
from touchline.llm.shingle_sets import Similarity
from touchline.llm.sieve import BitmapFilter
from touchline.llm.tiles import search_lists
from touchline.operators.components import connected_components
from touchline.operators.keyed import first_per_key, skew_join, top_per_key
from touchline.sources.scratch import (
    ScratchSpace,
    materialize,
    materialize_with_metrics,
)

# Fixed cost added to each member's delta size, which limits a pack to about 500 members.
_MEMBER_WEIGHT = 128
_PACK_WEIGHT = 1 << 16
_MIN_SHARED_ANCHORS = 2


def jaccard_classes(
    docs: DataFrame, words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Cluster near duplicates, returning `doc_id`, `n_shingles`, `component_id` and `n_links` for each document.

    Text is split on ASCII whitespace, with A to Z lowercased. A document's shingles are its distinct n-grams of
    `words` words, or a single shingle of all its words if it has fewer. Two documents match if the Jaccard similarity
    of their shingle sets is at least `threshold`. `component_id` is the smallest id in the document's connected
    component, and `n_links` is the number of other rows that it matches directly.

    A text that is null or has no words matches nothing. Duplicate rows and rows that share an id count as separate
    documents. Null ids sort last. Other columns are ignored, and empty input produces empty output.
    """
    with ScratchSpace(docs.sparkSession) as scratch:
        clusters = _JaccardJoin(docs, words, threshold, scratch).classes(
            within_families=True
        )
        return materialize(
            clusters.select("doc_id", "n_shingles", "component_id", "n_links")
        )


def drop_near_duplicates(
    docs: DataFrame, words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the row with the smallest id in each `jaccard_classes` cluster, preserving all columns.

    Rows without words are always kept. Matches within a family are not counted, so near duplicates take linear time.
    """
    with ScratchSpace(docs.sparkSession) as scratch:
        clusters = (
            _JaccardJoin(docs, words, threshold, scratch)
            .classes(within_families=False)
            .where(col("n_shingles") > 0)
        )
        key_counts = clusters.groupBy("row_key", "is_first").count()
        dup_keys = key_counts.where(~col("is_first") | (col("count") > 1))
        dup_keys, metrics = materialize_with_metrics(dup_keys, count=count("*"))

    key_filter = BitmapFilter(dup_keys.select("row_key"), metrics["count"])
    rank_col = unique_column_name(docs, "place")
    candidates = key_filter.passing(docs, row_key())
    false_positives = candidates.join(
        dup_keys, row_key() == dup_keys["row_key"], "left_anti"
    )
    canonical_copies = candidates.join(
        dup_keys, (row_key() == dup_keys["row_key"]) & dup_keys["is_first"], "left_semi"
    )
    deduplicated = top_per_key(
        canonical_copies, [row_key()], ["doc_id"], 1, rank_col
    ).drop(rank_col)
    return (
        key_filter.held_back(docs, row_key()).union(false_positives).union(deduplicated)
    )


class _JaccardJoin:
    """The stages of a Jaccard self-join. Intermediate tables are stored in `scratch`."""

    def __init__(
        self, docs: DataFrame, words: int, threshold: float, scratch: ScratchSpace
    ):
        if words < 1 or not 0 < threshold <= 1:
            raise ValueError(
                "Shingles need at least one word, and the threshold must be above 0 and at most 1"
            )
        self._texts = docs.select(
            "doc_id", row_key().alias("row_key"), sanitize_text().alias("text")
        )
        self._similarity = Similarity(
            words, Fraction(threshold).limit_denominator(1_000_000)
        )
        self._scratch = scratch

    def classes(self, within_families: bool) -> DataFrame:
        """Assign every row to a cluster. `n_links` is complete only if `within_families` is true."""
        profiles = self._profiles()
        sets = self._distinct_sets(profiles)
        members = self._members(sets)
        families = self._families(members)
        pairs = search_lists(
            self._index(profiles, members, families), shingle_sets.skip_search
        )
        if within_families:
            pairs = pairs.union(
                families.where(~col("is_all_core")).select("family", "family")
            )
        matches = self._answers(pairs, members, families)

        components = connected_components(
            matches.where(col("a") != col("b")).select("a", "b"), self._scratch
        )
        labels = families.select("family", "core_copies").join(
            components.toDF("family", "label"), "family", "left"
        )
        labelled = skew_join(
            members, labels.withColumn("label", coalesce("label", "family")), ["family"]
        )
        canonical_doc = F.min(struct(isnull("doc_id"), "doc_id", "row_key")).alias(
            "first"
        )
        clusters = skew_join(
            labelled, labelled.groupBy("label").agg(canonical_doc), ["label"]
        )
        clusters = clusters.join(
            matches.groupBy("set_id").agg(F.sum("links").alias("links")),
            "set_id",
            "left",
        )
        clique_size = (
            when(col("is_core"), col("core_copies"))
            .otherwise(col("copies"))
            .alias("alike")
        )
        clustered_docs = skew_join(
            profiles,
            clusters.select("digest", clique_size, "links", "first"),
            ["digest"],
            "left",
        )
        return clustered_docs.select(
            "doc_id",
            "row_key",
            col("size").alias("n_shingles"),
            coalesce("first.doc_id", "doc_id").alias("component_id"),
            zeroifnull(col("alike") - 1 + zeroifnull("links")).alias("n_links"),
            (col("row_key") == col("first.row_key")).alias("is_first"),
        )

    def _frequency_levels(self) -> np.ndarray:
        """Build a fixed-size table of log2 frequencies that separates common shingles from rare ones."""
        similarity = self._similarity
        partial_counts = self._texts.select("text").mapInArrow(
            lambda batches: shingle_sets.repeated_shingles(batches, similarity),
            "cell int, count bigint",
        )
        bin_levels = (
            partial_counts.groupBy("cell")
            .agg(floor(log2(F.sum("count"))).cast("tinyint").alias("level"))
            .toArrow()
        )
        levels = np.zeros(shingle_sets.FREQUENCY_BINS, np.int8)
        levels[bin_levels["cell"].to_numpy()] = bin_levels["level"].to_numpy()
        return levels

    def _profiles(self) -> DataFrame:
        """Compute each document's shingle profile and assign it a unique `set_id`."""
        compute_profile = partial(
            shingle_sets.profile,
            similarity=self._similarity,
            levels=self._frequency_levels(),
        )
        profiled = self._texts.withColumn(
            "profile", apply_text_udf(compute_profile, shingle_sets.PROFILE_SCHEMA)
        )
        profiles = profiled.select(
            monotonically_increasing_id().alias("set_id"),
            "doc_id",
            "row_key",
            "profile.*",
        )
        return self._scratch.save(profiles)

    def _distinct_sets(self, profiles: DataFrame) -> DataFrame:
        """Deduplicate non-empty shingle sets, keeping the first document of each and counting its `copies`."""
        profile_cols = profiles.drop("digest", "prefix").columns
        first_doc = min_by(
            struct(*profile_cols), struct(isnull("doc_id"), "doc_id", "set_id")
        ).alias("first")
        sets = (
            profiles.where(col("size") > 0)
            .groupBy("digest")
            .agg(count("*").alias("copies"), first_doc)
        )
        return self._scratch.save(sets.select("digest", "copies", "first.*"))

    def _members(self, sets: DataFrame) -> DataFrame:
        """Assign each set to a `family`, keyed by its leader's id, and compute its delta from that leader."""
        proposals, metrics = self._scratch.save_measured(
            _propose_leaders(sets), count=count("*")
        )
        texts = self._scratch.save(
            self._texts_of(sets, proposals, 2 * metrics["count"])
        )
        leader_ids = proposals.select(col("family").alias("set_id")).distinct()
        candidates = proposals.join(leader_ids, "set_id", "left_anti").join(
            texts, "set_id"
        )
        followers = map_slices(
            skew_join(candidates, texts.toDF("family", "leader_text"), ["family"]),
            partial(shingle_sets.differences, similarity=self._similarity),
            "set_id bigint, family bigint, added array<bigint>, removed array<bigint>",
        )
        deltas = {name: coalesce(name, array()) for name in ("added", "removed")}
        members = sets.drop("anchors", "centrality").join(followers, "set_id", "left")
        members = members.withColumns(
            {"family": coalesce("family", "set_id"), **deltas}
        )
        # A core member would match another with the same set and delta sizes even if their deltas were disjoint.
        size = col("size")
        is_core = self._similarity.links(
            size - F.size("added") - F.size("removed"), size, size
        )
        return self._scratch.save(members.withColumn("is_core", is_core))

    def _families(self, members: DataFrame) -> DataFrame:
        """Aggregate member statistics by family.

        If members of two families match, the leaders' symmetric difference is at most the sum of their `slack` values.
        """
        distance = F.size("added") + F.size("removed")
        stats = members.groupBy("family").agg(
            count("*").alias("sets"),
            F.max(distance + col("allowance")).alias("slack"),
            ceil(F.sum(distance + _MEMBER_WEIGHT) / _PACK_WEIGHT).alias("packs"),
            F.sum(when(col("is_core"), col("copies"))).alias("core_copies"),
            every("is_core").alias("is_all_core"),
        )
        return self._scratch.save(
            stats.join(
                members.select(col("set_id").alias("family"), "histogram"), "family"
            )
        )

    def _index(
        self, profiles: DataFrame, members: DataFrame, families: DataFrame
    ) -> DataFrame:
        """Build an inverted index with one entry per family and potentially shared prefix shingle.

        Each entry uses the most permissive size and position bounds among the family's members.
        """
        prefixes = profiles.select("set_id", "size", "prefix").join(
            members.select("set_id", "family"), "set_id"
        )
        shingles = posexplode("prefix").alias("position", "list")
        postings = self._scratch.save(prefixes).select("family", "size", shingles)
        list_flags = postings.groupBy("list").agg(
            (F.min("family") < F.max("family")).alias("is_shared")
        )
        shared, metrics = self._scratch.save_measured(
            list_flags.where("is_shared").select("list"), count=count("*")
        )

        numerator, denominator = self._similarity.threshold.as_integer_ratio()
        max_match_size = floor_div(
            (col("size") - col("position")) * (numerator + denominator), numerator
        ) - col("size")
        candidate_postings = BitmapFilter(shared, metrics["count"]).passing(
            postings, col("list")
        )
        entries = candidate_postings.groupBy("list", "family").agg(
            F.min("size").alias("size"),
            least(F.max(max_match_size), lit(1 << 31)).alias("reach"),
        )
        enriched = self._scratch.save(entries).join(
            families.select("family", "slack", "histogram"), "family"
        )
        return enriched.withColumnRenamed("family", "member").withColumn(
            "indexed", col("reach") >= col("size")
        )

    def _answers(
        self, pairs: DataFrame, members: DataFrame, families: DataFrame
    ) -> DataFrame:
        """Verify candidate family pairs, counting each set's matching documents in the other family as `links`."""
        pairs, metrics = self._scratch.save_measured(pairs, count=count("*"))
        leaders = self._texts_of(members, pairs, 2 * metrics["count"]).toDF(
            "family", "text"
        )
        family_sizes = families.select("family", "sets", "packs").join(
            _distinct_set_ids(pairs).toDF("family"), "family"
        )
        # Core members get negative pack ids.
        pack_id = (
            pmod(xxhash64("set_id"), "packs")
            - col("is_core").cast("int") * col("packs")
        ).alias("pack")
        grouped = skew_join(members, family_sizes, ["family"]).groupBy(
            "family", "sets", pack_id
        )
        packs = grouped.agg(
            collect_list(struct("set_id", "size", "copies", "added", "removed")).alias(
                "members"
            )
        )
        packs = self._scratch.save(skew_join(packs, leaders, ["family"]))

        def join_packs(
            df: DataFrame, side: str, join_keys: list[str], *columns: str
        ) -> DataFrame:
            renamed = packs.select("family", *columns).toDF(
                side, *(f"{name}_{side}" for name in columns)
            )
            return skew_join(df, renamed, join_keys)

        tiles = join_packs(
            join_packs(pairs, "a", ["a"], "sets", "pack"), "b", ["b"], "sets", "pack"
        )
        tiles = tiles.where(
            (col("a") != col("b")) | (greatest("pack_a", lit(0)) <= col("pack_b"))
        )
        # Join the larger family last to avoid shuffling its packs once per pair.
        sides = [array(f"sets_{side}", side, f"pack_{side}") for side in "ab"]
        smaller = least(*sides)
        larger = greatest(*sides)
        tiles = tiles.select(smaller[1], smaller[2], larger[1], larger[2]).toDF(
            "a", "pack_a", "b", "pack_b"
        )
        for side in "ab":
            tiles = join_packs(
                tiles, side, [side, f"pack_{side}"], "pack", "text", "members"
            )
        count_matches = partial(
            shingle_sets.derived_answers, similarity=self._similarity
        )
        return self._scratch.save(
            map_slices(
                tiles, count_matches, "a bigint, b bigint, set_id bigint, links bigint"
            )
        )

    def _texts_of(self, sets: DataFrame, pairs: DataFrame, max_sets: int) -> DataFrame:
        """Return `set_id` and `text` for the sets referenced in `pairs`. `max_sets` is an upper bound on their count."""
        keys = sets.select("set_id", "row_key").join(
            _distinct_set_ids(pairs), "set_id", "left_semi"
        )
        candidates = BitmapFilter(keys.select("row_key"), max_sets).passing(
            self._texts, col("row_key")
        )
        return (
            first_per_key(candidates, ["row_key"], ["doc_id"])
            .join(keys, "row_key")
            .select("set_id", "text")
        )


def _propose_leaders(sets: DataFrame) -> DataFrame:
    """Propose as each set's `family` the other set that leads most of its anchors. The most central set leads an anchor."""
    set_anchors = sets.select(
        "set_id", "centrality", explode("anchors").alias("anchor")
    )
    anchor_leaders = set_anchors.groupBy("anchor").agg(
        max_by("set_id", "centrality").alias("family"),
        F.max("centrality").alias("merit"),
        count("*").alias("sets"),
    )
    joined = skew_join(
        set_anchors.select("set_id", "anchor"),
        anchor_leaders.where(col("sets") > 1),
        ["anchor"],
    )
    candidates = joined.where(col("family") != col("set_id")).repartition("set_id")
    votes = (
        candidates.groupBy("set_id", "family", "merit")
        .count()
        .where(col("count") >= _MIN_SHARED_ANCHORS)
    )
    return first_per_key(
        votes, ["set_id"], [desc("count"), desc("merit"), "family"]
    ).select("set_id", "family")


def _distinct_set_ids(pairs: DataFrame) -> DataFrame:
    return pairs.select(explode(array(*pairs.columns)).alias("set_id")).distinct()
