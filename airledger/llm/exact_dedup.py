"""Exact deduplication with content-defined chunking, using only DataFrame functions.

Chunk boundaries depend on content, so a passage produces the same chunks wherever it appears. Each distinct
chunk is assigned an ID, and a text's *recipe* is its ordered list of chunk IDs. Two texts are equal if and
only if their recipes are. Text is shuffled once, as distinct chunks, to check for ID collisions; all grouping
and joining is done on the recipes.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    collect_set,
    concat,
    count,
    explode,
    flatten,
    greatest,
    is_valid_utf8,
    length,
    lit,
    posexplode,
    row_number,
    sequence,
    sha2,
    shiftrightunsigned,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from airledger.llm.frames import let, stored, text_or_empty, temp_column_name
from airledger.operators.joins import join_groups
from airledger.sources.scratch import Scratch


@dataclass(frozen=True)
class ChunkingConfig:
    """Chunking and fingerprinting settings. They do not affect which texts are identified as duplicates.

    Attributes:
        mean_words: A chunk starts wherever the hash of two adjacent words is divisible by this value.
        max_bytes: Longer chunks are split into parts of this size.
        fingerprint_bits: Number of hash bits used in a chunk's ID, from 1 to 64.
    """

    mean_words: int = 128
    max_bytes: int = 16_384
    fingerprint_bits: int = 64

    def chunks(self, text: Column) -> Column:
        """Split ``text`` into binary chunks. Empty text produces one empty chunk."""

        def split_at_boundaries(words: Column) -> Column:
            def is_boundary(position: Column) -> Column:
                is_endpoint = (position == 0) | (position == size(words))
                return is_endpoint | (
                    xxhash64(words[position - 1], words[position]) % self.mean_words
                    == 0
                )

            def build_chunk(start: Column, end: Column) -> Column:
                joined = array_join(F.slice(words, start + 1, end - start), " ")
                return when(start == 0, joined).otherwise(concat(lit(" "), joined))

            def build_chunks(boundaries: Column) -> Column:
                return transform(
                    F.slice(boundaries, 2, size(boundaries)),
                    lambda end, index: build_chunk(boundaries[index], end),
                )

            return let(
                F.filter(sequence(lit(0), size(words)), is_boundary), build_chunks
            )

        def split_by_size(chunk: Column) -> Column:
            starts = sequence(
                lit(1), greatest(length(chunk), lit(1)), lit(self.max_bytes)
            )
            return transform(
                starts, lambda start: chunk.substr(start, lit(self.max_bytes))
            )

        # Splitting would replace invalid UTF-8 bytes, making different texts compare equal.
        words = when(is_valid_utf8(text), split(text, " ")).otherwise(array(text))
        return flatten(
            transform(
                let(words, split_at_boundaries).cast("array<binary>"), split_by_size
            )
        )

    def fingerprint(self, chunk: Column) -> Column:
        """Return the hash component of a chunk's ID."""
        return shiftrightunsigned(xxhash64(chunk), 64 - self.fingerprint_bits)


DEFAULT_CHUNKING_CONFIG = ChunkingConfig()


def find_exact_duplicates(
    docs: DataFrame, config: ChunkingConfig = DEFAULT_CHUNKING_CONFIG
) -> DataFrame:
    """Return one row per document: ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    Among byte-identical texts, the one with the largest ``doc_id`` is kept. Null text is treated as empty. Rows
    with the same ID and text count as one document. A null ID sorts before all others.
    """
    texts = docs.select("doc_id", text_or_empty().alias("text"))
    # Wrap the digest in a generator so it is computed once per text rather than once per chunk.
    hashed = texts.withColumn("text_sha256", explode(array(sha2("text", 256))))
    chunks = hashed.select(
        "doc_id",
        "text_sha256",
        posexplode(config.chunks(col("text"))).alias("place", "chunk"),
    )
    with Scratch(docs.sparkSession) as scratch:
        chunk_ids = sort_array(collect_set(struct("place", "fingerprint", "variant")))
        doc_chunk_ids = (
            _assign_chunk_ids(chunks, config, scratch)
            .groupBy("doc_id", "text_sha256")
            .agg(chunk_ids.alias("steps"))
        )
        recipe = flatten(
            transform(
                "steps", lambda chunk_id: array(chunk_id.fingerprint, chunk_id.variant)
            )
        )
        recipes = stored(
            doc_chunk_ids.select("doc_id", "text_sha256", recipe.alias("recipe"))
        )
    groups = recipes.groupBy("recipe").agg(
        F.max("doc_id").alias("keep_id"), count("*").alias("group_size")
    )
    is_kept = col("doc_id").eqNullSafe(col("keep_id")).alias("kept")
    return join_groups(recipes, groups, ["recipe"]).select(
        "doc_id", "keep_id", "group_size", is_kept, "text_sha256"
    )


def drop_exact_duplicates(
    docs: DataFrame, config: ChunkingConfig = DEFAULT_CHUNKING_CONFIG
) -> DataFrame:
    """Deduplicate ``docs`` by text, keeping the row selected by ``find_exact_duplicates``.

    Rows are filtered by ID. Only rows with a duplicate ID are shuffled, to distinguish them by text.
    """
    duplicates = stored(
        find_exact_duplicates(docs, config)
        .filter("NOT kept")
        .select("doc_id", "text_sha256")
    )
    shared_ids = stored(
        docs.groupBy("doc_id").count().filter("count > 1").select("doc_id")
    )
    deduplicated = join_groups(
        docs, duplicates.select("doc_id").union(shared_ids), ["doc_id"], "anti"
    )
    if shared_ids.isEmpty():
        return deduplicated
    keys = ["doc_id", digest_col := temp_column_name()]
    shared_id_docs = join_groups(docs, shared_ids, ["doc_id"], "semi").withColumn(
        digest_col, sha2(text_or_empty(), 256)
    )
    return deduplicated.union(
        join_groups(shared_id_docs, duplicates.toDF(*keys), keys, "anti")
        .dropDuplicates(keys)
        .drop(digest_col)
    )


def _assign_chunk_ids(
    chunks: DataFrame, config: ChunkingConfig, scratch: Scratch
) -> DataFrame:
    """Append each chunk's ID: its ``fingerprint`` plus a ``variant`` number that resolves hash collisions."""
    fingerprint = config.fingerprint(col("chunk"))
    distinct_chunks = (
        chunks.select("chunk").distinct().withColumn("fingerprint", fingerprint)
    )
    collisions = stored(
        distinct_chunks.groupBy("fingerprint").count().filter("count > 1"), scratch
    )
    chunks = chunks.withColumn("fingerprint", fingerprint)
    if collisions.isEmpty():
        return chunks.withColumn("variant", lit(0))
    colliding_chunks = (
        join_groups(chunks, collisions, ["fingerprint"], "semi")
        .select("fingerprint", "chunk")
        .distinct()
    )
    variant_number = row_number().over(
        Window.partitionBy("fingerprint").orderBy("chunk")
    )
    variants = stored(
        colliding_chunks.select("chunk", variant_number.alias("variant")), scratch
    )
    return join_groups(chunks, variants, ["chunk"], "left").fillna(0, ["variant"])
