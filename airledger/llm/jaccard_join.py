"""An exact similarity join on word shingles: the grouped prefix join of Bouros, Ge and Mamoulis (2012).

With shingles ordered from rare to frequent, two similar sets must share one among their first few, their
*prefix*. Documents with the same size and prefix form a *group*. Pairs of groups are filtered by prefix, size
and position; the pairs that remain are expanded to their members, whose whole sets are then compared.

A document's set is that of its distinct runs of ``width`` words, with A to Z in lower case. A shorter text is
one shingle. A null text, or one without words, has the empty set and is linked with nothing. Shingles are
compared by 64-bit hashes. Rows with the same ``doc_id`` are one document, and rows without one are left out.
"""

from collections.abc import Iterable, Iterator
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from airledger.llm.arrays import to_byte_buffers
from airledger.llm.components import find_connected_components
from airledger.llm.frames import (
    append_computed_columns,
    iter_blocks,
    stored,
    text_or_empty,
)
from airledger.llm.repeats import find_duplicate_key_records
from airledger.llm.words import (
    distinct_per_text,
    is_whitespace,
    lower_ascii,
    find_runs,
    hash_shingles,
    hash_spans,
)
from airledger.operators.joins import join_groups, join_null_safe
from airledger.operators.sizing import repartition_across_cores
from airledger.sources.scratch import Scratch

_SHINGLE_DTYPE = np.dtype([("key", np.int64), ("doc_id", np.int64)])
# The groups under one shingle are paired in tiles, about so many to a side.
_TILE = 256


class SimilarPairs(NamedTuple):
    """All links of a corpus, without expanding copies into pairs.

    Attributes:
        members: ``doc_id``, ``n_shingles`` and ``set_id``, the smallest id with the same set.
        pairs: The linked set ids ``a`` < ``b``, and their ``similarity``.
    """

    members: DataFrame
    pairs: DataFrame


def find_similar_pairs(
    docs: DataFrame, width: int = 5, threshold: float = 0.75
) -> SimilarPairs:
    """Every pair of different sets whose Jaccard similarity is at least ``threshold``."""
    with Scratch(docs.sparkSession) as scratch:
        join = _PrefixJoin(docs, width, threshold, scratch)
        each_alone = join.groups.select(
            "set_id", "group_id", col("set_id").alias("class_id")
        )
        return SimilarPairs(
            stored(join.members), stored(join.links_between(each_alone))
        )


def cluster_near_duplicates(
    docs: DataFrame, width: int = 5, threshold: float = 0.75
) -> DataFrame:
    """Per document ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id that it reaches by links.

    A family of near copies has quadratically many links, nearly all redundant. So each set is first compared
    with the most promising one under each shingle of its prefix, which connects such families at linear
    cost. The full join then runs only between sets that are not connected yet; no link that matters is lost.
    """
    with Scratch(docs.sparkSession) as scratch:
        join = _PrefixJoin(docs, width, threshold, scratch)
        families = find_connected_components(join.links_to_leaders(), scratch)
        placed = join.groups.select(
            "set_id", "group_id", col("set_id").alias("class_id")
        )
        bridges = stored(
            join.links_between(
                stored(_resolve_roots(placed, "class_id", families), scratch)
            ),
            scratch,
        )
        merged = find_connected_components(
            _resolve_roots(_resolve_roots(bridges, "a", families), "b", families),
            scratch,
        )
        members = join.members.withColumnRenamed("set_id", "component_id")
        return stored(
            _resolve_roots(
                _resolve_roots(members, "component_id", families),
                "component_id",
                merged,
            )
        )


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, threshold: float = 0.75
) -> DataFrame:
    """The rows of ``docs`` that have the smallest id of their class, or no id."""
    classes = cluster_near_duplicates(docs, width, threshold)
    return join_groups(
        docs,
        classes.filter("doc_id != component_id").select("doc_id"),
        ["doc_id"],
        "anti",
    )


class _PrefixJoin:
    """The stored sets, groups and prefix index of one corpus."""

    def __init__(self, docs: DataFrame, width: int, threshold: float, scratch: Scratch):
        if width < 1 or not 0 < threshold <= 1:
            raise ValueError(
                "width must be positive, and threshold above 0 and at most 1"
            )
        self._threshold = Fraction(threshold).limit_denominator(1_000_000)
        self._scratch = scratch
        texts = docs.select(
            col("doc_id").cast("long"), text_or_empty().alias("text")
        ).filter("doc_id IS NOT NULL")
        sizes = stored(_count_shingles(texts, width), scratch)
        linkable = stored(
            self._linkable(_find_shared_shingles(texts, width, sizes, scratch), sizes),
            scratch,
        )
        copies = stored(
            _replace_key_with_min(
                linkable.select("doc_id", "digest"), "digest", "doc_id", "set_id"
            ),
            scratch,
        )
        placed = join_groups(sizes, copies, ["doc_id"], "left")
        self.members = placed.withColumn("set_id", coalesce("set_id", "doc_id"))
        distinct = join_groups(linkable, copies.filter("doc_id = set_id"), ["doc_id"])
        self._sets = distinct.select(
            "set_id", col("n_shingles").alias("size"), "shared"
        )
        self.groups = stored(
            _replace_key_with_min(
                stored(self._prefixes(), scratch), "digest", "set_id", "group_id"
            ),
            scratch,
        )

    def links_to_leaders(self) -> DataFrame:
        """The links of each set to its group's first, and of that to the leader under each shingle of its prefix."""
        postings = self._postings(self.groups.filter("set_id = group_id"))
        # The fewer rarer shingles a set has, the more of the others it can be similar to.
        promise = struct(
            (col("size") - col("rest")).alias("rarer"), "size", "rest", "group_id"
        )
        led = join_null_safe(
            postings,
            postings.groupBy("key").agg(F.min(promise).alias("other")),
            ["key"],
        )
        leaders = led.filter(self._may_link()).select(
            col("group_id").alias("a"), col("other.group_id").alias("b")
        )
        return self._verified(leaders.union(self.groups.select("set_id", "group_id")))

    def links_between(self, classes: DataFrame) -> DataFrame:
        """All links between sets whose ``class_id`` differs. ``classes`` also has ``set_id`` and ``group_id``."""
        parts = stored(classes.select("group_id", "class_id").distinct(), self._scratch)
        postings = self._postings(
            join_groups(self.groups.filter("set_id = group_id"), parts, ["group_id"]),
            "class_id",
        )
        pairs = stored(self._group_pairs(postings), self._scratch)
        for side in ("a", "b"):
            opened = repartition_across_cores(pairs, "a", "b").select("*", f"{side}.*")
            expanded = join_groups(opened, classes, ["group_id", "class_id"])
            pairs = expanded.withColumn(side, col("set_id")).select("a", "b")
        return self._verified(pairs)

    def _reaches(self, overlap: Column, union: Column) -> Column:
        return (
            overlap.cast("long") * self._threshold.denominator
            >= union.cast("long") * self._threshold.numerator
        )

    def _linkable(self, shared: DataFrame, sizes: DataFrame) -> DataFrame:
        """The documents that share enough shingles with others to have a link. Equal sets have one ``digest``."""
        # A bucket holds hardly two shingles of one document, so there is nothing to combine before the shuffle.
        lists = (
            shared.repartition("doc_id")
            .groupBy("doc_id")
            .agg(collect_list("key").alias("shared"))
        )
        sets = join_groups(
            lists.withColumn("shared", sort_array(array_distinct("shared"))),
            sizes,
            ["doc_id"],
        )
        has_own_shingles = when(size("shared") != col("n_shingles"), col("doc_id"))
        linkable = sets.filter(self._reaches(size("shared"), col("n_shingles")))
        return linkable.withColumn("digest", _digest(has_own_shingles, col("shared")))

    def _prefixes(self) -> DataFrame:
        """Each set's prefix without the shingles that no other set has, and the number of its ``common`` ones."""
        shingles = self._sets.select("set_id", "size", explode("shared").alias("key"))
        counted = join_null_safe(
            shingles, shingles.groupBy("key").count().filter("count > 1"), ["key"]
        )
        by_rarity = sort_array(collect_list(struct("count", "key")))["key"]
        ordered = (
            counted.repartition("set_id")
            .groupBy("set_id", "size")
            .agg(by_rarity.alias("keys"))
        )
        common = size("keys")
        prefix = F.filter(
            "keys", lambda _, place: self._reaches(common - place, col("size"))
        )
        prefixes = ordered.filter(self._reaches(common, col("size"))).select(
            "set_id", "size", common.alias("common"), prefix.alias("prefix")
        )
        return prefixes.withColumn(
            "digest", _digest(col("size"), col("common"), col("prefix"))
        )

    @staticmethod
    def _postings(groups: DataFrame, *carried: str) -> DataFrame:
        """One row per group and shingle of its prefix. ``rest`` counts that shingle and the more frequent ones."""
        listed = groups.select(
            "group_id",
            "size",
            "common",
            *carried,
            posexplode("prefix").alias("place", "key"),
        )
        return listed.withColumn("rest", col("common") - col("place")).drop(
            "common", "place"
        )

    def _may_link(self) -> Column:
        """Whether a posting and the ``other`` could be similar, if theirs is the first shingle that they share."""
        overlap = least("rest", "other.rest")
        return self._reaches(overlap, col("size") + col("other.size") - overlap)

    def _group_pairs(self, postings: DataFrame) -> DataFrame:
        """The pairs of groups in different classes that pass the filters, the larger sets as ``a``.

        A posting first meets one summary per tile of each other class, so its own class costs it nothing.
        """
        # The smaller set of a pair must share a shingle from a shorter prefix.
        indexed = postings.filter(
            self._reaches(col("rest"), 2 * col("size") - col("rest"))
        )
        extent = (
            F.min("size").alias("size"),
            F.max("rest").alias("rest"),
            ceil(F.count("*") / _TILE).alias("tiles"),
        )
        cells = stored(indexed.groupBy("key", "class_id").agg(*extent), self._scratch)
        fits = (col("other.size") <= col("size")) & self._may_link()

        summaries = cells.select(
            "key", struct("class_id", "size", "rest", "tiles").alias("other")
        )
        met = join_groups(postings, summaries, ["key"]).filter(
            (col("class_id") != col("other.class_id")) & fits
        )
        every_tile = explode(sequence(lit(0), col("other.tiles") - 1))
        probes = met.select(
            *postings.columns,
            col("other.class_id").alias("cell"),
            every_tile.alias("tile"),
        )

        tiled = join_groups(
            indexed, cells.select("key", "class_id", "tiles"), ["key", "class_id"]
        ).select(
            "key",
            col("class_id").alias("cell"),
            pmod(xxhash64("group_id"), "tiles").alias("tile"),
            struct("group_id", "class_id", "size", "rest").alias("other"),
        )
        pairs = join_null_safe(probes, tiled, ["key", "cell", "tile"]).filter(fits)
        sides = struct("group_id", "class_id").alias("a"), struct(
            "other.group_id", "other.class_id"
        ).alias("b")
        return pairs.select(*sides).distinct()

    def _verified(self, candidates: DataFrame) -> DataFrame:
        ordered = least("a", "b").alias("a"), greatest("a", "b").alias("b")
        pairs = candidates.filter("a != b").select(*ordered).distinct()
        for side in ("a", "b"):
            pairs = join_null_safe(
                pairs, self._sets.toDF(side, f"size_{side}", f"shared_{side}"), [side]
            )
        # As the output of a generator, the overlap is computed once rather than wherever it is used.
        counted = pairs.withColumn(
            "overlap", explode(array(size(array_intersect("shared_a", "shared_b"))))
        )
        overlap = col("overlap")
        union = col("size_a") + col("size_b") - col("overlap")
        return counted.filter(self._reaches(overlap, union)).select(
            "a", "b", (overlap / union).alias("similarity")
        )


def _build_shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = to_byte_buffers(texts)
    words = find_runs(~is_whitespace(data), offsets)
    hashes = hash_spans(lower_ascii(data), words.starts, words.lengths)
    return distinct_per_text(*hash_shingles(hashes, words.offsets, width))


def _count_shingles(texts: DataFrame, width: int) -> DataFrame:
    def count(block: pa.Array) -> list[np.ndarray]:
        return [np.diff(_build_shingle_sets(block, width)[1])]

    # Named as the result, the text is replaced by it instead of being carried through Python.
    counted = append_computed_columns(
        texts.toDF("doc_id", "n_shingles"),
        [col("n_shingles")],
        "n_shingles BIGINT",
        count,
    )
    return counted.groupBy("doc_id").agg(F.max("n_shingles").alias("n_shingles"))


def _find_shared_shingles(
    texts: DataFrame, width: int, sizes: DataFrame, scratch: Scratch
) -> DataFrame:
    def shingles(batches: Iterable[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for block in iter_blocks(batches, "text"):
            hashes, offsets = _build_shingle_sets(block["text"], width)
            records = np.empty(len(hashes), _SHINGLE_DTYPE)
            records["key"] = hashes.view(np.int64)
            records["doc_id"] = np.repeat(block["doc_id"].to_numpy(), np.diff(offsets))
            yield records

    total = sizes.agg(F.sum("n_shingles")).first()[0] or 0
    return stored(
        find_duplicate_key_records(texts, shingles, _SHINGLE_DTYPE, total), scratch
    )


def _digest(*values: Column) -> Column:
    """A 128-bit digest of the values."""
    return struct(xxhash64(lit(1), *values), xxhash64(lit(2), *values))


def _replace_key_with_min(
    rows: DataFrame, key: str, value: str, name: str
) -> DataFrame:
    """Replaces the column ``key`` by the smallest ``value`` among the rows that have that key."""
    return join_groups(
        rows, rows.groupBy(key).agg(F.min(value).alias(name)), [key]
    ).drop(key)


def _resolve_roots(rows: DataFrame, column: str, roots: DataFrame) -> DataFrame:
    """Replaces each id in ``column`` by its root, if it has one."""
    joined = join_groups(
        rows, roots.withColumnRenamed("node", column), [column], "left"
    )
    return joined.withColumn(column, coalesce("root", column)).drop("root")
