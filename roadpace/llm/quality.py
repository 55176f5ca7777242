"""Quality rules in pure Spark SQL: reject texts whose distributions are outliers for their language.

A reference holds two histograms: character classes, and the most common words by rank with one bin for all others.
Both are similar across languages, so each language's histograms are smoothed toward those of the whole corpus, more
strongly when its texts are few or atypical. A text is scored by its Jensen-Shannon distances from the reference for
its `lang`, falling back to the pooled reference if there is none. The references are joined as a lookup table.
"""

import json
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_distinct,
    array_intersect,
    array_join,
    array_remove,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    desc,
    explode_outer,
    flatten,
    from_json,
    get,
    greatest,
    inline,
    least,
    length,
    lit,
    log2,
    max_by,
    regexp_count,
    regexp_replace,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from roadpace import workspace
from roadpace.llm.words import extract_words
from roadpace.operators.lookup import LookupTable
from roadpace.operators.ordering import top_k_per_group

SYMBOL_PATTERN = "[#*$%&|<>]"

# Lowercase or caseless letters and whitespace make up most of a text, so they are stripped before counting the
# other classes: uppercase letters, digits, symbols and sentence punctuation. A final class catches everything else.
_PLAIN_TEXT_PATTERN = r"[a-z\s\p{Ll}\p{Lo}\p{Lm}\p{M}]+"
_CHAR_CLASS_PATTERNS = (
    r"\p{Lu}",
    r"\p{N}",
    SYMBOL_PATTERN,
    r"""[.,;:'"()\-–—’“”«»。，、]""",
)

_WINDOW_WORDS = 8
_MAX_COMMON_WORD_CHARS = 4
_SHARE_BINS = 2000

# Vocabulary size of the pooled reference. Each word takes its rank from the language that uses it most.
_POOLED_WORDS = 1000

# A `lang` whose median class shares are this far from the corpus's is not a real language and gets zero weight.
_IMPLAUSIBLE_THRESHOLD = 0.25

_REFERENCE_SCHEMA = (
    "classes array<double>, ranked array<array<string>>, shares array<double>"
)


@dataclass(frozen=True)
class ReferenceHistograms:
    """A lookup table from `lang` to `reference`, plus the `pooled` reference (None if the corpus has no text).

    A reference holds the typical share of each character class, the words at each rank, and each rank's share.
    """

    languages: LookupTable
    pooled: dict[str, list] | None


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds. Each histogram check is skipped for texts shorter than its guard length.

    A histogram of n items has sampling noise, so a distance may reach `sqrt(limit² + noise / n)`. If common
    words make up a fifth of a language, a text without any scores 0.33, so the word limit starts just below that.
    """

    min_words: int = 20
    max_repeat_percent: int = 30
    class_guard_chars: int = 100
    class_limit: float = 0.15
    class_noise: float = 5.0
    word_guard_words: int = 50
    word_limit: float = 0.22
    word_noise: float = 3.0


def learn_references(
    documents: DataFrame, common_words: int = 24, prior_texts: int = 100
) -> ReferenceHistograms:
    """Learn both histograms for each `lang` and for the whole corpus, in a single pass over the texts.

    Class shares are medians across texts, so they are robust to a minority of junk. Common words are the most
    frequent words of up to four letters, with ties broken by code point order. The pooled shares act as a prior
    worth `prior_texts` texts, so a language with few texts is not just compared against itself.
    """
    counts = workspace.spool(_count_histogram_items(documents))
    bin_counts = counts.filter(col("step").isNotNull())
    word_counts = counts.filter(col("step").isNull())
    short_words = word_counts.filter(col("word").rlike(r"^[\p{L}\p{M}]+$"))
    top_words = workspace.spool(
        top_k_per_group(short_words, "lang", [desc("count"), "word"], common_words)
    )
    word_totals = word_counts.groupBy("lang").agg(F.sum("count").alias("n_words"))
    pooled = _build_pooled_reference(bin_counts, top_words, word_totals, common_words)

    top_word_lists = top_words.groupBy("lang").agg(
        sort_array(collect_list(struct("position", "word", "count"))).alias("top")
    )
    lang_stats = (
        _median_class_shares(bin_counts)
        .join(word_totals, "lang")
        .join(top_word_lists, "lang", "left")
    )
    prior = _reference_literal(pooled)
    plausibility = greatest(
        1
        - (
            _jensen_shannon_distance(col("classes"), prior["classes"])
            / _IMPLAUSIBLE_THRESHOLD
        )
        ** 2,
        lit(0.0),
    )
    entries_by_rank = transform(prior["shares"], lambda _, rank: get("top", rank))
    word_shares = transform(
        entries_by_rank,
        lambda entry: coalesce(entry["count"] / col("n_words"), lit(0.0)),
    )

    def blend_with_prior(shares: Column, name: str) -> Column:
        return zip_with(
            shares, prior[name], lambda p, q: col("say") * p + (1 - col("say")) * q
        ).alias(name)

    reference = struct(
        blend_with_prior(col("classes"), "classes"),
        transform(
            entries_by_rank, lambda entry: array_compact(array(entry["word"]))
        ).alias("ranked"),
        blend_with_prior(word_shares, "shares"),
    )
    weighted_stats = lang_stats.withColumn(
        "say", plausibility * col("texts") / (col("texts") + prior_texts)
    )
    references_df = weighted_stats.select("lang", "texts", reference.alias("reference"))
    return ReferenceHistograms(
        LookupTable.of(references_df, ["lang"], "texts", workspace.spool), pooled
    )


def _count_histogram_items(documents: DataFrame) -> DataFrame:
    """Count, per `lang`, each short `word`, all longer words together, and the texts in each bin (`step`) of a `class`.

    Bins are exploded together with the words and are distinguished from them by a leading space.
    """
    texts = documents.select(
        _lang_column(documents), col("text").cast("string")
    ).filter(col("text") != "")
    bin_keys = transform(
        _let(_count_char_classes(col("text")), _normalise_counts),
        lambda share, i: concat_ws(
            " ", lit(""), i, F.round(share * _SHARE_BINS).cast("int")
        ),
    )
    item = col("item")
    is_bin = item.startswith(" ")
    parts = split(item, " ")
    # Exploding a precomputed column keeps it in codegen, and only an outer explode avoids evaluating it twice.
    item_arrays = texts.select(
        "lang", concat(bin_keys, extract_words(col("text"))).alias("items")
    )
    items = item_arrays.select("lang", explode_outer("items").alias("item"))
    group_key = when(is_bin | (length(item) <= _MAX_COMMON_WORD_CHARS), item)
    return (
        items.groupBy("lang", group_key.alias("item"))
        .count()
        .select(
            "lang",
            when(~is_bin, item).alias("word"),
            *[
                when(is_bin, parts[i].cast("int")).alias(name)
                for i, name in ((1, "class"), (2, "step"))
            ],
            "count",
        )
    )


def _median_class_shares(bin_counts: DataFrame) -> DataFrame:
    """Return, per `lang`, the number of `texts` and the median share of each class, normalised to sum to 1."""
    class_window = Window.partitionBy("lang", "class")
    cumulative_counts = bin_counts.withColumns(
        {
            "texts": F.sum("count").over(class_window),
            "through": F.sum("count").over(class_window.orderBy("step")),
        }
    )
    medians = [
        F.min(when(col("class") == i, col("step") + 0.5))
        for i in range(len(_CHAR_CLASS_PATTERNS) + 2)
    ]
    upper_halves = cumulative_counts.filter(2 * col("through") >= col("texts")).groupBy(
        "lang", "texts"
    )
    return upper_halves.agg(
        array(*[median / reduce(add, medians) for median in medians]).alias("classes")
    )


def _build_pooled_reference(
    bin_counts: DataFrame,
    top_words: DataFrame,
    word_totals: DataFrame,
    common_words: int,
) -> dict[str, list] | None:
    pooled_bin_counts = bin_counts.groupBy(
        lit("all").alias("lang"), "class", "step"
    ).agg(F.sum("count").alias("count"))
    median_row = _median_class_shares(pooled_bin_counts).first()
    if median_row is None:
        return None
    n_words = word_totals.agg(F.sum("n_words")).first()[0] or 1
    counts_by_rank = dict(top_words.groupBy("position").sum("count").collect())
    dominant_rank = max_by("position", struct("count", "position"))
    words_by_frequency = (
        top_words.groupBy("word")
        .agg(dominant_rank, F.sum("count").alias("uses"))
        .orderBy(desc("uses"), "word")
    )
    vocabulary = words_by_frequency.take(_POOLED_WORDS)
    ranks = range(1, common_words + 1)
    return {
        "classes": median_row["classes"],
        "ranked": [
            [word for word, position, _ in vocabulary if position == rank]
            for rank in ranks
        ],
        "shares": [counts_by_rank.get(rank, 0) / n_words for rank in ranks],
    }


def assess_quality(
    documents: DataFrame,
    references: ReferenceHistograms,
    rules: QualityRules = QualityRules(),
) -> DataFrame:
    """Return `doc_id`, the counts, the distances and the verdict for each input row.

    `word_chars` counts the code points in words, `n_symbols` the characters matching `SYMBOL_PATTERN`, `n_dup_lines`
    the non-blank lines that duplicate an earlier line, and `n_repeat_words` the words within eight-word
    windows that occur more than once. `base_failed` flags too few words or too many repeated words.
    `class_distance` and `word_distance` (0 to 1) are null for texts below the guard length, or if the references
    were learned from no text. `kept` is true unless the base rules or a distance reject the text.

    A text whose `lang` is null, missing or not in the references falls back to the pooled reference. A null text is
    treated as empty and rejected. Texts are never truncated. Duplicate rows get the same result, other
    columns are ignored, and empty input produces empty output.
    """
    return _with_references(documents, references).select(
        "row.doc_id", inline(array(_quality_verdict(references, rules)))
    )


def filter_passing_documents(
    documents: DataFrame,
    references: ReferenceHistograms,
    rules: QualityRules = QualityRules(),
) -> DataFrame:
    """Return the rows that pass `assess_quality`, with all columns unchanged."""
    return (
        _with_references(documents, references)
        .filter(_quality_verdict(references, rules)["kept"])
        .select("row.*")
    )


def _lang_column(documents: DataFrame) -> Column:
    return (
        (col("lang") if "lang" in map(str.lower, documents.columns) else lit(None))
        .cast("string")
        .alias("lang")
    )


def _reference_literal(reference: dict[str, list] | None) -> Column:
    return from_json(
        lit(reference and json.dumps(reference)).cast("string"), _REFERENCE_SCHEMA
    )


def _with_references(
    documents: DataFrame, references: ReferenceHistograms
) -> DataFrame:
    return references.languages.join(
        documents.select(_lang_column(documents), struct("*").alias("row")),
        ["reference"],
    )


def _quality_verdict(references: ReferenceHistograms, rules: QualityRules) -> Column:
    text = coalesce(col("row.text").cast("string"), lit(""))
    reference = coalesce("reference", _reference_literal(references.pooled))

    def compute_metrics(features: Column) -> Column:
        words = features["words"]
        class_counts = features["classes"]
        n_words = size(words).cast("long")
        n_chars = _array_sum(class_counts)
        should_check_classes = reference.isNotNull() & (
            n_chars >= rules.class_guard_chars
        )
        should_check_words = reference.isNotNull() & (n_words >= rules.word_guard_words)
        non_blank_lines = F.filter(split(text, "\n"), lambda line: line.rlike(r"\S"))
        return struct(
            n_words.alias("n_words"),
            length(array_join(words, "")).cast("long").alias("word_chars"),
            class_counts[1 + _CHAR_CLASS_PATTERNS.index(SYMBOL_PATTERN)]
            .cast("long")
            .alias("n_symbols"),
            _let(
                non_blank_lines, lambda lines: size(lines) - size(array_distinct(lines))
            )
            .cast("long")
            .alias("n_dup_lines"),
            _count_repeated_words(words).cast("long").alias("n_repeat_words"),
            n_chars.alias("n_chars"),
            when(
                should_check_classes,
                _jensen_shannon_distance(
                    _normalise_counts(class_counts), reference["classes"]
                ),
            ).alias("class_distance"),
            when(should_check_words, _word_distance(words, reference)).alias(
                "word_distance"
            ),
        )

    def apply_rules(metrics: Column) -> Column:
        n_words = metrics["n_words"]
        base_failed = (n_words < rules.min_words) | (
            100 * metrics["n_repeat_words"] > rules.max_repeat_percent * n_words
        )
        is_class_outlier = _exceeds_threshold(
            metrics["class_distance"],
            rules.class_limit,
            rules.class_noise,
            metrics["n_chars"],
        )
        is_word_outlier = _exceeds_threshold(
            metrics["word_distance"], rules.word_limit, rules.word_noise, n_words
        )
        counts = [
            metrics[name].alias(name)
            for name in (
                "n_words",
                "word_chars",
                "n_symbols",
                "n_dup_lines",
                "n_repeat_words",
            )
        ]
        distances = [
            metrics[name].alias(name) for name in ("class_distance", "word_distance")
        ]
        return struct(
            *counts,
            base_failed.alias("base_failed"),
            (~(base_failed | is_class_outlier | is_word_outlier)).alias("kept"),
            *distances,
        )

    features = struct(
        extract_words(text).alias("words"), _count_char_classes(text).alias("classes")
    )
    return _let(_let(features, compute_metrics), apply_rules)


def _exceeds_threshold(
    distance: Column, limit: float, noise: float, sample_size: Column
) -> Column:
    return coalesce(
        distance * distance > limit**2 + try_divide(lit(noise), sample_size), lit(False)
    )


def _count_char_classes(text: Column) -> Column:
    def count_classes(non_plain_text: Column) -> Column:
        counts = array(
            length(text) - length(non_plain_text),
            *[
                regexp_count(non_plain_text, lit(pattern))
                for pattern in _CHAR_CLASS_PATTERNS
            ],
        )
        return _let(
            counts,
            lambda class_counts: array_append(
                class_counts, length(text) - _array_sum(class_counts)
            ),
        )

    return _let(regexp_replace(text, _PLAIN_TEXT_PATTERN, ""), count_classes)


def _word_distance(words: Column, reference: Column) -> Column:
    def append_other_bin(shares: Column) -> Column:
        return array_append(shares, 1.0 - _array_sum(shares, "double"))

    def compute_shares_by_rank(short_words: Column) -> Column:
        def count_occurrences(word: Column) -> Column:
            return size(short_words) - size(array_remove(short_words, word))

        def compute_share(rank_words: Column, matches: Column) -> Column:
            return _array_sum(
                transform(array_intersect(matches, rank_words), count_occurrences)
            ) / size(words)

        matched_words = array_intersect(short_words, flatten(reference["ranked"]))
        return _let(
            matched_words,
            lambda matches: transform(
                reference["ranked"],
                lambda rank_words: compute_share(rank_words, matches),
            ),
        )

    shares = _let(
        F.filter(words, lambda word: length(word) <= _MAX_COMMON_WORD_CHARS),
        compute_shares_by_rank,
    )
    return _jensen_shannon_distance(
        _let(shares, append_other_bin), append_other_bin(reference["shares"])
    )


def _jensen_shannon_distance(shares: Column, other_shares: Column) -> Column:
    """Return the square root of the Jensen-Shannon divergence in bits."""

    def divergence_term(p: Column, q: Column) -> Column:
        return reduce(
            add, [when(x > 0, x * log2(2 * x / (p + q))).otherwise(0.0) for x in (p, q)]
        )

    return sqrt(
        greatest(
            _array_sum(zip_with(shares, other_shares, divergence_term), "double") / 2,
            lit(0.0),
        )
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words in repeated windows, using 64-bit hashes built by doubling. Only texts with a repeat are sorted."""

    def double_window(hashes: Column, width: int) -> Column:
        def hash_pairs(current_hashes: Column) -> Column:
            count = size(current_hashes) - width
            return zip_with(
                F.slice(current_hashes, 1, count),
                F.slice(current_hashes, width + 1, count),
                lambda left, right: xxhash64(left, right),
            )

        return _let(hashes, hash_pairs)

    def find_duplicate_starts(sorted_windows: Column) -> Column:
        def is_duplicate(window: Column, i: Column) -> Column:
            return (get(sorted_windows, i - 1)["hash"] == window["hash"]) | (
                get(sorted_windows, i + 1)["hash"] == window["hash"]
            )

        return sort_array(F.filter(sorted_windows, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        return _array_sum(
            transform(
                starts,
                lambda start, i: least(get(starts, i + 1) - start, lit(_WINDOW_WORDS)),
            )
        )

    def count_repeats(window_hashes: Column) -> Column:
        sorted_windows = sort_array(
            transform(
                window_hashes,
                lambda window_hash, i: struct(
                    window_hash.alias("hash"), i.alias("start")
                ),
            )
        )
        return when(
            size(array_distinct(window_hashes)) < size(window_hashes),
            _let(_let(sorted_windows, find_duplicate_starts), count_covered_words),
        ).otherwise(0)

    window_hashes = reduce(
        double_window, (1, 2, 4), transform(words, lambda word: xxhash64(word))
    )
    return when(
        size(words) > _WINDOW_WORDS, _let(window_hashes, count_repeats)
    ).otherwise(0)


def _normalise_counts(counts: Column) -> Column:
    return _let(
        _array_sum(counts), lambda total: transform(counts, lambda count: count / total)
    )


def _array_sum(values: Column, data_type: str = "int") -> Column:
    return aggregate(values, lit(0).cast(data_type), lambda acc, x: acc + x)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once. Spark would otherwise inline it at every use, even in a loop."""
    return transform(array(value), lambda bound: body(bound))[0]
