"""Quality rules based on distribution divergence, using only built-in DataFrame functions.

Prose in a given language has a stable distribution of letters, digits, punctuation and common words.
Menus, all-caps text, symbol spam and keyword lists deviate from it. Reference distributions are computed per
language from the corpus, and a document is rejected if its Jensen-Shannon distance from them is too large.
"""

from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_join,
    array_min,
    array_prepend,
    array_remove,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    exists,
    explode,
    first,
    forall,
    get,
    greatest,
    least,
    length,
    lit,
    log2,
    lower,
    map_from_arrays,
    map_from_entries,
    map_values,
    median,
    nullifzero,
    octet_length,
    regexp_count,
    regexp_replace,
    replace,
    row_number,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    transform_values,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from airledger.llm.frames import (
    WHITESPACE_CHARS,
    let,
    stored,
    text_or_empty,
    temp_column_name,
    split_words,
)
from airledger.operators.joins import join_groups
from airledger.sources.scratch import Scratch

# Character classes: whitespace, uppercase, digits, clause-ending punctuation and other punctuation.
# Lowercase or caseless letters and all remaining characters form two additional classes.
_RARE_CHAR_CLASSES = (
    WHITESPACE_CHARS,
    r"\p{Lu}\p{Lt}",
    r"\p{N}",
    ".,。、，",
    r"\p{P}&&[^.,。、，]",
)
_LOWERCASE_LATIN = "".join(filter(str.islower, map(chr, range(256))))
_SYMBOLS = "#*$%&|<>"
_WINDOW_WORDS = 5
_REFERENCE_SCHEMA = (
    "lang STRING, classes ARRAY<DOUBLE>, words MAP<STRING, DOUBLE>, shared BOOLEAN"
)


@dataclass(frozen=True)
class QualityRules:
    """Rule thresholds and reference sizes. Distances range from 0 to 1.

    Attributes:
        min_words: Minimum word count to pass the base rules.
        max_repeat_percent: Maximum percentage of words in repeated five-word windows to pass the base rules.
        max_class_distance: Distance threshold for the character class histogram.
        class_guard_chars: Minimum character count for the character class check; shorter texts are too noisy.
        max_word_distance: Distance threshold for the common word histogram, where all other words share one bin.
            The threshold and its noise tolerance scale down with the reference's vocabulary coverage, so a text
            with no common words is rejected once it reaches ``word_guard_words``.
        word_guard_words: Minimum word count for the common word check; shorter texts are too noisy.
        min_expected_common: Minimum expected number of common words, given the text's language, for the same check.
        class_noise_bits, word_noise_bits: Noise tolerance. A text of n characters or words may diverge by an extra
            ``bits / n``, since sampling noise or a single address or number can shift a short text's histogram that far.
        common_words: Number of most frequent short words per language to treat as common.
        common_word_chars: Maximum length of a common word.
        languages: Maximum number of references, ranked by text volume, to share with other ``lang`` values.
            Every language has a reference for its own documents.
        min_shared_words: Minimum number of words a reference must be computed from to be shared.
    """

    min_words: int = 10
    max_repeat_percent: int = 20
    max_class_distance: float = 0.16
    class_guard_chars: int = 100
    class_noise_bits: float = 16.0
    max_word_distance: float = 0.3
    word_guard_words: int = 50
    word_noise_bits: float = 4.0
    common_words: int = 24
    common_word_chars: int = 5
    languages: int = 200
    min_shared_words: int = 5_000
    min_expected_common: float = 5.0


DEFAULT_QUALITY_RULES = QualityRules()


class LanguageReference(NamedTuple):
    """A language's character class distribution and common word frequencies, relative to all words.

    A ``shared`` reference applies to all documents; otherwise it applies only to documents in its language.
    """

    classes: list[float]
    words: dict[str, float]
    shared: bool = True


def fit_references(
    docs: DataFrame, rules: QualityRules = DEFAULT_QUALITY_RULES
) -> dict[str | None, LanguageReference]:
    """Collect the result of ``build_reference_table`` into a dict keyed by language."""
    return _collect_references(build_reference_table(docs, rules))


def build_reference_table(
    docs: DataFrame, rules: QualityRules = DEFAULT_QUALITY_RULES
) -> DataFrame:
    """Compute a reference from all documents of each ``lang`` (including null) that has at least one word.

    Each character class ratio is the median across documents, which makes it robust to low-quality outliers.
    """
    texts = docs.select(col("lang").cast("string"), text_or_empty().alias("text"))
    with Scratch(docs.sparkSession) as scratch:
        class_counts = let(
            _extract_rare_characters(col("text")),
            lambda rare_chars: _count_char_classes(col("text"), rare_chars),
        )
        doc_counts = texts.filter("text != ''").select(
            "lang", explode(array(class_counts)).alias("counts")
        )
        doc_stats = doc_counts.withColumn("chars", _array_sum(col("counts"), lit(0)))
        # Rounding limits the number of distinct ratios, which bounds the aggregation state of the exact median.
        ratios = (
            F.round(col("counts")[index] / col("chars"), 4)
            for index in range(len(_RARE_CHAR_CLASSES) + 2)
        )
        class_medians = doc_stats.groupBy("lang").agg(
            array(*map(median, ratios)).alias("classes"), F.sum("chars").alias("chars")
        )

        word = col("word")
        words = texts.select("lang", explode(split_words(col("text"))).alias("word"))
        short_words = words.withColumn(
            "word", when(length(word) <= rules.common_word_chars, lower(word))
        )
        counts = stored(short_words.groupBy("lang", "word").count(), scratch)
        rank = row_number().over(
            Window.partitionBy("lang").orderBy(desc("count"), "word")
        )
        ranked = counts.filter(word.rlike(r"^\p{L}+$")).withColumn("place", rank)
        common_words = ranked.filter(col("place") <= rules.common_words)
        entries = common_words.groupBy("lang").agg(
            sort_array(collect_list(struct("word", "count"))).alias("entries")
        )
        word_totals = counts.groupBy("lang").agg(F.sum("count").alias("n_words"))

        stats = class_medians.unionByName(entries, allowMissingColumns=True)
        stats = stats.unionByName(word_totals, allowMissingColumns=True)
        merged = stats.groupBy("lang").agg(
            *(first(name, ignorenulls=True).alias(name) for name in stats.columns[1:])
        )
        languages = stored(merged.filter("n_words > 0"), scratch)
        ranked_langs = languages.filter(
            col("n_words") >= rules.min_shared_words
        ).orderBy(desc("chars"), "lang")
        shared_langs = [
            row.lang
            for row in ranked_langs.limit(rules.languages).select("lang").collect()
        ]
        ratio_sum = coalesce(nullifzero(_array_sum(col("classes"), lit(0.0))), lit(1.0))
        word_counts = map_from_entries(coalesce("entries", array()))
        ref_table = languages.select(
            "lang",
            transform("classes", lambda ratio: ratio / ratio_sum).alias("classes"),
            transform_values(
                word_counts, lambda _, count: count / col("n_words")
            ).alias("words"),
            exists(
                lit(shared_langs).cast("array<string>"),
                lambda lang: lang.eqNullSafe(col("lang")),
            ).alias("shared"),
        )
        return stored(ref_table)


def evaluate_quality(
    docs: DataFrame,
    references: dict[str | None, LanguageReference] | None = None,
    rules: QualityRules = DEFAULT_QUALITY_RULES,
) -> DataFrame:
    """Append quality metrics and pass/fail flags. By default, ``references`` are computed from ``docs``.

    The metrics are ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` (non-blank lines that duplicate an
    earlier line) and ``n_repeat_words``; ``base_failed`` flags rows that fail the base rules. ``class_distance`` and
    ``word_distance`` are the minimum distances over the row's own reference and the shared references, which act as
    fallbacks for a wrong or missing ``lang``. They are null, and reject nothing, if the text is below the minimum
    length or no reference applies.
    ``kept`` is the overall result. Null text is treated as empty and fails the base rules. Duplicate rows are
    evaluated independently. Rows are shuffled only if the reference table is too large to broadcast.
    """
    if references is None:
        ref_table = build_reference_table(docs, rules)
        references = _collect_references(ref_table.filter("shared"))
    else:
        ref_rows = [(lang, *reference) for lang, reference in references.items()]
        ref_table = broadcast(
            docs.sparkSession.createDataFrame(ref_rows, _REFERENCE_SCHEMA)
        )
    shared_refs = [reference for reference in references.values() if reference.shared]
    text, join_key, lang_ref = (
        text_or_empty(),
        temp_column_name(),
        col(lang_ref_name := temp_column_name()),
    )
    lang = col("lang") if "lang" in map(str.lower, docs.columns) else lit(None)
    ref_lookup = ref_table.select(
        col("lang").alias(join_key),
        struct(*LanguageReference._fields).alias(lang_ref_name),
    )
    joined = join_groups(
        docs.withColumn(join_key, lang.cast("string")), ref_lookup, [join_key], "left"
    )

    def build_metrics_struct(
        words: Column, rare_chars: Column, class_counts: Column
    ) -> Column:
        class_distance = when(
            length(text) >= rules.class_guard_chars,
            _class_distance(class_counts, shared_refs, lang_ref),
        )
        word_comparisons = when(
            size(words) >= rules.word_guard_words,
            _compare_word_distributions(words, shared_refs, lang_ref),
        )
        return struct(
            size(words).cast("long").alias("n_words"),
            (length(text) - class_counts[1]).cast("long").alias("word_chars"),
            regexp_count(rare_chars, lit(f"[{_SYMBOLS}]"))
            .cast("long")
            .alias("n_symbols"),
            _count_duplicate_lines(text).cast("long").alias("n_dup_lines"),
            _repeated_words(words).cast("long").alias("n_repeat_words"),
            class_distance.alias("class_distance"),
            word_comparisons.alias("word_fits"),
        )

    def compute_metrics(words: Column, rare_chars: Column) -> Column:
        return let(
            _count_char_classes(text, rare_chars),
            lambda class_counts: build_metrics_struct(words, rare_chars, class_counts),
        )

    metrics_expr = let(
        split_words(text),
        lambda words: let(
            _extract_rare_characters(text),
            lambda rare_chars: compute_metrics(words, rare_chars),
        ),
    )
    # Emit the metrics from a generator (explode) so they are computed once, however often later filters use them.
    metrics = col(metrics_name := temp_column_name())
    with_metrics = joined.withColumn(metrics_name, explode(array(metrics_expr)))
    is_repetitive = (
        100 * metrics.n_repeat_words > rules.max_repeat_percent * metrics.n_words
    )
    base_failed = (metrics.n_words < rules.min_words) | is_repetitive
    is_class_outlier = (
        metrics.class_distance**2 - rules.max_class_distance**2
    ) * length(text) > rules.class_noise_bits
    is_word_outlier = _is_word_distribution_outlier(
        metrics.word_fits, metrics.n_words, lang_ref, rules
    )
    flags = {
        "base_failed": base_failed,
        "kept": ~base_failed
        & ~coalesce(is_class_outlier | is_word_outlier, lit(False)),
    }
    columns = {
        field: metrics[field]
        for field in with_metrics.schema[metrics_name].dataType.names
    }
    columns["word_distance"] = array_min(columns.pop("word_fits")["distance"])
    return with_metrics.withColumns(columns | flags).drop(
        metrics_name, join_key, lang_ref_name
    )


def drop_low_quality(
    docs: DataFrame, rules: QualityRules = DEFAULT_QUALITY_RULES
) -> DataFrame:
    """Return the rows of ``docs`` that pass ``evaluate_quality``, unchanged."""
    packed = docs.select("text", "lang", struct("*").alias("row"))
    return evaluate_quality(packed, rules=rules).filter("kept").select("row.*")


def _collect_references(ref_table: DataFrame) -> dict[str | None, LanguageReference]:
    return {lang: LanguageReference(*fields) for lang, *fields in ref_table.collect()}


def _extract_rare_characters(text: Column) -> Column:
    """Remove lowercase or caseless letters, spaces, full stops and commas, leaving a few percent of typical prose."""
    # An enumerated regex character class uses a lookup table, so this pass removes most of the text cheaply.
    remaining = regexp_replace(text, f"[{_LOWERCASE_LATIN} .,]+", "")
    return regexp_replace(remaining, r"[\p{Ll}\p{Lo}\p{Lm}\p{M}]+", "")


def _count_char_classes(text: Column, rare_chars: Column) -> Column:
    """Count lowercase or caseless letters, characters in each rare class, and all remaining characters.

    Regexes are matched only against ``rare_chars``.
    """

    def count_occurrences(character: str) -> Column:
        return octet_length(text) - octet_length(replace(text, lit(character)))

    def count_non_lowercase(rare_counts: Column) -> Column:
        whitespace, uppercase, digits, clause_marks, punctuation = (
            rare_counts[index] for index in range(len(_RARE_CHAR_CLASSES))
        )
        whitespace = whitespace + count_occurrences(" ")
        clause_marks = clause_marks + count_occurrences(".") + count_occurrences(",")
        return array(
            whitespace,
            uppercase,
            digits,
            clause_marks,
            punctuation,
            length(rare_chars) - _array_sum(rare_counts, lit(0)),
        )

    def prepend_lowercase_count(counts: Column) -> Column:
        return array_prepend(counts, length(text) - _array_sum(counts, lit(0)))

    match_counts = array(
        *(
            length(regexp_replace(rare_chars, f"[^[{char_class}]]+", ""))
            for char_class in _RARE_CHAR_CLASSES
        )
    )
    return let(let(match_counts, count_non_lowercase), prepend_lowercase_count)


def _count_duplicate_lines(text: Column) -> Column:
    lines = F.filter(
        split(text, "\n"), lambda line: line.rlike(f"[^{WHITESPACE_CHARS}]")
    )
    return let(
        lines, lambda non_blank: size(non_blank) - size(array_distinct(non_blank))
    )


def _repeated_words(words: Column) -> Column:
    """Count the words covered by repeated windows. Only windows with matching hashes are compared as text."""

    def find_duplicates(entries: Column, key_fn: Callable[[Column], Column]) -> Column:
        def find_adjacent_duplicates(sorted_entries: Column) -> Column:
            def has_duplicate(entry: Column, index: Column) -> Column:
                prev_key, next_key = (
                    key_fn(get(sorted_entries, index + step)) for step in (-1, 1)
                )
                return (key_fn(entry) == prev_key) | (key_fn(entry) == next_key)

            return F.filter(sorted_entries, has_duplicate)

        return let(sort_array(entries), find_adjacent_duplicates)

    def extract_window(packed_key: Column) -> Column:
        start = packed_key.bitwiseAND(2**31 - 1).cast("int")
        return struct(
            array_join(F.slice(words, start + 1, _WINDOW_WORDS), " ").alias("words"),
            start.alias("start"),
        )

    def count_covered_words(starts: Column) -> Column:
        increments = transform(
            starts,
            lambda start, index: least(
                lit(_WINDOW_WORDS), start - get(starts, index - 1)
            ),
        )
        return _array_sum(increments, lit(0))

    def count_repeats(hashes: Column) -> Column:
        # Pack the window hash into the high bits and its start into the low bits: integers sort much faster than structs.
        packed_keys = transform(
            hashes, lambda value, start: shiftleft(value, 31) + start
        )
        candidates = find_duplicates(
            packed_keys, lambda packed_key: shiftright(packed_key, 31)
        )
        repeated = find_duplicates(
            transform(candidates, extract_window), lambda entry: entry.words
        )
        return when(
            size(array_distinct(hashes)) < size(hashes),
            let(sort_array(repeated["start"]), count_covered_words),
        )

    return coalesce(
        when(size(words) > _WINDOW_WORDS, let(_window_hashes(words), count_repeats)),
        lit(0),
    )


def _window_hashes(words: Column) -> Column:
    starts = sequence(lit(0), size(words) - _WINDOW_WORDS)
    return transform(
        starts,
        lambda start: xxhash64(
            *(words[start + offset] for offset in range(_WINDOW_WORDS))
        ),
    )


def _class_distance(
    counts: Column, shared_refs: list[LanguageReference], lang_ref: Column
) -> Column:
    distributions = lit([reference.classes for reference in shared_refs]).cast(
        "array<array<double>>"
    )
    distributions = when(
        ~lang_ref.shared, array_append(distributions, lang_ref.classes)
    ).otherwise(distributions)

    def min_distance(ratios: Column) -> Column:
        return array_min(
            transform(
                distributions,
                lambda ref_ratios: _jensen_shannon_distance(
                    zip_with(ratios, ref_ratios, _shared_information)
                ),
            )
        )

    return let(
        transform(counts, lambda count: try_divide(count, _array_sum(counts, lit(0)))),
        min_distance,
    )


def _is_word_distribution_outlier(
    comparisons: Column, n_words: Column, lang_ref: Column, rules: QualityRules
) -> Column:
    """Check whether a text's word distribution exceeds the per-reference distance threshold for every reference."""

    def max_divergence(count: Column) -> Column:
        return rules.max_word_distance**2 + rules.word_noise_bits / greatest(
            count, lit(1)
        )

    def exceeds_threshold(comparison: Column) -> Column:
        # For a text with no common words, the divergence is just over half the reference's vocabulary coverage.
        scale = least(
            lit(1.0),
            try_divide(
                comparison.covered / 2, max_divergence(lit(rules.word_guard_words))
            ),
        )
        return (comparison.covered == 0) | (
            comparison.distance**2 > scale * max_divergence(n_words)
        )

    too_noisy = (
        n_words * _vocabulary_coverage(lang_ref.words) < rules.min_expected_common
    )
    return (
        (size(comparisons) > 0)
        & forall(comparisons, exceeds_threshold)
        & ~coalesce(too_noisy, lit(False))
    )


def _compare_word_distributions(
    words: Column, shared_refs: list[LanguageReference], lang_ref: Column
) -> Column:
    """Return the ``distance`` and vocabulary coverage (``covered``) for each reference that applies to a text."""
    lowercase_words = transform(words, lambda word: lower(word))
    lang_words = F.filter(
        lowercase_words, lambda word: lang_ref.words[word].isNotNull()
    )
    lang_comparison = when(
        ~lang_ref.shared,
        _compare_to_references(words, lang_words, array(lang_ref.words)),
    ).otherwise(array())
    vocabulary = sorted({word for reference in shared_refs for word in reference.words})
    if not vocabulary:
        return lang_comparison
    freq_maps = (
        map_from_arrays(lit(list(freqs)), lit(list(freqs.values())))
        for _, freqs, _ in shared_refs
    )
    distributions = array(
        *(freq_map.cast("map<string,double>") for freq_map in freq_maps)
    )
    short_words = F.filter(
        words, lambda word: length(word) <= max(map(len, vocabulary))
    )
    common_words = F.filter(
        transform(short_words, lambda word: lower(word)),
        lambda word: word.isin(vocabulary),
    )
    return concat(
        lang_comparison, _compare_to_references(words, common_words, distributions)
    )


def _compare_to_references(
    words: Column, common_words: Column, distributions: Column
) -> Column:
    """Compare ``words`` to each of the reference ``distributions``. ``common_words`` holds the in-vocabulary words."""

    def build_histogram(matched_words: Column) -> Column:
        def build_entry(word: Column) -> Column:
            count = size(matched_words) - size(array_remove(matched_words, word))
            return struct(word.alias("word"), (count / size(words)).alias("share"))

        return transform(array_distinct(matched_words), build_entry)

    def compare(histogram: Column, ref_freqs: Column) -> Column:
        def compare_overlap(overlap: Column) -> Column:
            other_bin_freqs = 1 - _array_sum(
                overlap["share"], lit(0.0)
            ), 1 - _vocabulary_coverage(ref_freqs)
            terms = transform(
                overlap,
                lambda entry: _shared_information(entry.share, ref_freqs[entry.word]),
            )
            distance = _jensen_shannon_distance(
                array_append(terms, _shared_information(*other_bin_freqs))
            )
            return struct(
                distance.alias("distance"),
                _vocabulary_coverage(ref_freqs).alias("covered"),
            )

        return let(
            F.filter(histogram, lambda entry: ref_freqs[entry.word].isNotNull()),
            compare_overlap,
        )

    return let(
        let(common_words, build_histogram),
        lambda histogram: transform(
            distributions, lambda ref_freqs: compare(histogram, ref_freqs)
        ),
    )


def _vocabulary_coverage(word_freqs: Column) -> Column:
    return _array_sum(map_values(word_freqs), lit(0.0))


def _shared_information(p: Column, q: Column) -> Column:
    """Return how much a bin with probabilities ``p`` and ``q`` reduces Jensen-Shannon divergence from its 1-bit maximum."""

    def compute_bits(pair: Column) -> Column:
        p, q = pair[0], pair[1]
        return when(
            (p > 0) & (q > 0), (p * log2(1 + q / p) + q * log2(1 + p / q)) / 2
        ).otherwise(0.0)

    return let(array(p, q), compute_bits)


def _jensen_shannon_distance(shared_information: Column) -> Column:
    return sqrt(greatest(lit(0.0), 1 - _array_sum(shared_information, lit(0.0))))


def _array_sum(values: Column, zero: Column) -> Column:
    return aggregate(values, zero, lambda total, value: total + value)
