"""Score documents with a stupid backoff language model (Brants et al., 2007), using count tables and joins.

1. Build one n-gram count table per order, keyed by the 64-bit hashes of the words. Each task pre-aggregates its own
   texts, and the partial counts are shuffled as one row per hash bucket and summed. Above order 1, singletons are
   pruned because they cannot change a score.
2. Every sub-sequence of a known n-gram is also known. A word's log score is therefore the fully backed-off score plus
   a gain for each known n-gram ending in that word. Joining each table to the next lower order yields those gains.
3. Join the exploded n-grams to the gains on their 64-bit hash and sum the gains per document. To avoid skew, the
   most frequent n-grams use a broadcast join and the rest use a shuffle hash join, so no task receives all
   occurrences of a hot key.

The tables grow with the corpus and are never collected in full to the driver. To bound disk usage, counting, gain
computation and joins run one hash range at a time for each order, and shuffle files and higher-order counts are
released after use.

Each range scans all texts, so a text's word hashes are packed into one binary value. Spark copies that as a whole,
whereas it would decode and convert an array element by element. The joins explode n-grams by offset into that value.
"""

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    count,
    count_if,
    explode,
    greatest,
    lit,
    log10,
    monotonically_increasing_id,
    pmod,
    rint,
    sequence,
    substring,
    try_divide,
    xxhash64,
    zeroifnull,
)

from roadpace import workspace
from roadpace.llm.arrays import counts_to_offsets, iter_text_slices
from roadpace.llm.words import hash_words, split_words

# Default Spark configs for this module, applied only where the session has not set them. They reduce disk usage and
# allow a shuffle hash join instead of a sort-merge join when all partitions are small.
_STEP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
    "parquet.dictionary.page.size": str(2**24),
    "parquet.enable.dictionary#words": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "16m",
}
_SLICE_BYTES = 2**20
_SLICE_WORDS = 2**20
_WORD_BYTES = 8
_ROW_BYTES = 64
_BUCKETS_PER_BLOCK = 8
_ODD_MULTIPLIER = np.int64(0x2545F4914F6CDD1D)

# Gains are summed as fixed-point multiples of this unit, so that scores do not depend on summation order.
_GAIN_UNIT = 2.0**-28


def count_ngrams(
    documents: DataFrame, order: int = 3, block_bytes: int = 2**26
) -> DataFrame:
    """Build an n-gram count table for scoring other corpora: `n`, the word hashes `w1`, `w2`, ... and `count`."""
    texts, n_words = _tokenize_documents(documents)
    orders = range(1, order + 1)
    parts = [
        part.withColumn("n", lit(n))
        for n in orders
        for part in _count_ngrams_of_order(texts, n_words, n, block_bytes)
    ]
    table = reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), parts)
    return table.select("n", *_key(order), "count")


def score_documents(
    documents: DataFrame,
    order: int = 3,
    alpha: float = 0.4,
    block_bytes: int = 2**26,
    counts: DataFrame | None = None,
) -> DataFrame:
    """Return `n_words`, `n_backoffs`, `log10_score` and `perplexity` for each input row of `doc_id` and `text`.

    Words are ASCII-lowercased, and n-grams never span documents. A word's score is the count of the longest
    n-gram ending in it divided by the count of its context. Both are leave-one-out counts, since every n-gram
    would otherwise be known. If no other occurrence exists, the word backs off to a shorter n-gram with a factor
    of `alpha`; a unigram scores its relative frequency. `log10_score` is the sum over the text, and `perplexity`
    is 10 ** (-log10_score / n_words). The scores are not probabilities, but rank texts by how typical they are.

    If `counts` from another corpus is given, leave-one-out is disabled and unigrams get add-one smoothing.
    `block_bytes` bounds how much of a table is held by one task or broadcast, and does not affect the results.

    Null texts and texts without words get a score of 0 and a null perplexity. Long texts are not truncated.
    Duplicate rows and rows with a null id are each counted and scored. Other columns are ignored, and empty
    input gives empty output.
    """
    texts, n_words = _tokenize_documents(documents)
    leave_one_out = int(counts is None)
    counts_by_order = {
        n: (
            _count_ngrams_of_order(texts, n_words, n, block_bytes)
            if leave_one_out
            else [counts.filter(col("n") == n)]
        )
        for n in range(1, order + 1)
    }
    unigram_counts = _union_all(counts_by_order[1])
    total = _total_count(unigram_counts)
    oov_score = -math.log10(total + 1 - leave_one_out)
    gain = log10(col("count") + 1 - leave_one_out)

    table = _with_join_key(
        unigram_counts.withColumns(
            {"gain": _to_fixed_point(gain), "score": oov_score + gain}
        ),
        1,
    )
    partial_sums = [_sum_gains_by_document(texts, table, 1, block_bytes)]
    for n in range(2, order + 1):
        # An n-gram's inner words appear in both its context and its suffix, so they co-partition all three tables.
        range_filters = _hash_partition_filters(
            _key(n)[1:-1], n if n > 2 and 8 * total > block_bytes else 1
        )
        parts = [
            _with_gains(
                _union_all(counts_by_order[n]),
                table,
                n,
                alpha,
                leave_one_out,
                range_filter,
            )
            for range_filter in range_filters
        ]
        # The join key takes more space than the word columns, but the highest order needs only the key.
        if n < order:
            parts = [_stored(part) for part in parts]
            table = _with_join_key(_union_all(parts), n)
        else:
            parts = [
                _stored(_with_join_key(part, n).select("key", "count", "gain"))
                for part in parts
            ]
            table = _union_all(parts)
        workspace.release(counts_by_order[n])
        partial_sums.append(_sum_gains_by_document(texts, table, n, block_bytes))
    document_gains = (
        _union_all(partial_sums)
        .groupBy("row")
        .agg(*[F.sum(name).alias(name) for name in ("gain", "known")])
    )

    length = col("n_words").cast("long")
    max_backoffs = sum((greatest(length - n, lit(0)) for n in range(1, order)), lit(0))
    score = (
        length * oov_score
        + max_backoffs * math.log10(alpha)
        + zeroifnull("gain") * _GAIN_UNIT
    )
    return texts.join(document_gains, "row", "left").select(
        "doc_id",
        length,
        (max_backoffs - zeroifnull("known")).alias("n_backoffs"),
        score.alias("log10_score"),
        F.pow(10, try_divide(-score, length)).alias("perplexity"),
    )


def _tokenize_documents(documents: DataFrame) -> tuple[DataFrame, int]:
    """Return the materialized documents with a unique `row` id and packed `words` hashes, and the total word count."""

    @arrow_udf("binary")
    def tokenize_and_hash(texts: pa.Array) -> pa.Array:
        slices = (
            split_words(pc.ascii_lower(text_slice))
            for _, text_slice in iter_text_slices(texts, _SLICE_BYTES)
        )
        return pa.concat_arrays(
            [
                _pack_longs(hash_words(words).view(np.int64), offsets)
                for offsets, words in slices
            ]
        )

    tokenized_df = documents.select(
        col("doc_id").cast("long"),
        tokenize_and_hash(col("text").cast("string")).alias("words"),
    )
    n_words = (F.length("words") / _WORD_BYTES).cast("int")
    texts = _stored(
        tokenized_df.withColumns(
            {"row": monotonically_increasing_id(), "n_words": n_words}
        )
    )
    return texts, texts.agg(F.sum("n_words")).first()[0] or 0


def _pack_longs(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack each segment of `values`, delimited by `offsets`, into one binary value of little-endian longs."""
    buffers = [
        None,
        pa.py_buffer(offsets * _WORD_BYTES),
        pa.py_buffer(np.ascontiguousarray(values, "<i8")),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def _unpack_longs(packed: pa.Array) -> np.ndarray:
    """Unpack binary values into one flat array of longs."""
    _, offsets, data = packed.cast(pa.large_binary()).buffers()
    start, end = np.frombuffer(offsets, np.int64)[
        [packed.offset, packed.offset + len(packed)]
    ]
    return np.frombuffer(data[start:end], "<i8")


def _union_all(parts: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.union, parts)


def _key(n: int) -> list[str]:
    return [f"w{position}" for position in range(1, n + 1)]


def _explode_ngrams(texts: DataFrame, n: int) -> DataFrame:
    """Return the `row` id and join `key` of every n-gram.

    `xxhash64` hashes a long as its little-endian bytes, so these keys match those from `_with_join_key`.
    """
    starts = sequence(lit(1), F.length("words") - n * _WORD_BYTES + 1, lit(_WORD_BYTES))
    words = [
        substring("words", col("start") + position * _WORD_BYTES, _WORD_BYTES)
        for position in range(n)
    ]
    ngrams = texts.filter(col("n_words") >= n).select(
        "row", "words", explode(starts).alias("start")
    )
    return ngrams.select("row", xxhash64(*words).alias("key"))


def _hash_partition_filters(columns: list[str], n_ranges: int) -> list[Column]:
    """Return predicates that split rows into `n_ranges` disjoint sets by the hash of `columns`."""
    if n_ranges == 1:
        return [lit(True)]
    return [pmod(xxhash64(*columns), lit(n_ranges)) == part for part in range(n_ranges)]


def _count_ngrams_of_order(
    texts: DataFrame, n_words: int, n: int, block_bytes: int
) -> list[DataFrame]:
    """Count the n-grams of order `n`, returning one materialized DataFrame per hash range.

    Using `n` ranges keeps each one about the size of the tokenized corpus.
    """
    n_ranges = n if _WORD_BYTES * n_words > block_bytes else 1
    n_buckets = _BUCKETS_PER_BLOCK * (
        n_words * _ROW_BYTES // (n_ranges * block_bytes) + 1
    )
    partial_counts = (
        _partial_counts_by_bucket(texts, n, part, n_ranges, n_buckets)
        for part in range(n_ranges)
    )
    return [_stored(_merge_bucket_counts(buckets, n)) for buckets in partial_counts]


def _partial_counts_by_bucket(
    texts: DataFrame, n: int, part: int, n_ranges: int, n_buckets: int
) -> DataFrame:
    """Pre-aggregate one hash range into a row per slice and `bucket`, with packed `w1`, `w2`, ... and `count`.

    Counts are packed because most n-grams are unique and per-row shuffle overhead far exceeds the payload. Rows are
    never empty and each n-gram appears once per slice, so there are never more rows than n-grams and a frequent
    n-gram does not skew its bucket.
    """
    columns = [*_key(n), "count"]
    bucket_width = 2**63 // (n_ranges * n_buckets) + 1

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words, is_valid in _iter_ngram_slices(batch["words"], n):
                hashes = (
                    reduce(lambda acc, word: acc * _ODD_MULTIPLIER + word, words).view(
                        np.uint64
                    )
                    >> 1
                )
                indices = np.flatnonzero(
                    is_valid & (hashes // (bucket_width * n_buckets) == part)
                )
                # Sorting by hash groups n-grams by bucket and makes equal n-grams adjacent within each bucket.
                indices = indices[np.argsort(hashes[indices])]
                run_starts, counts = _find_runs(*(word[indices] for word in words))
                distinct_indices = indices[run_starts]
                buckets = (hashes[distinct_indices] // bucket_width).view(np.int64)
                run_starts, bucket_sizes = _find_runs(buckets)
                arrays = [*(word[distinct_indices] for word in words), counts]
                packed = [
                    _pack_longs(values, counts_to_offsets(bucket_sizes))
                    for values in arrays
                ]
                yield pa.record_batch(
                    [buckets[run_starts], *packed], ["bucket", *columns]
                )

    schema = ", ".join(["bucket long", *(f"{name} binary" for name in columns)])
    return texts.select("words").mapInArrow(count_partition, schema)


def _iter_ngram_slices(
    texts: pa.Array, n: int
) -> Iterator[tuple[list[np.ndarray], np.ndarray]]:
    """Yield slices of n-word windows as one array per position, with a mask of the windows that stay within a text."""
    words = _unpack_longs(texts)
    lengths = pc.binary_length(texts).to_numpy() // _WORD_BYTES
    ends = np.cumsum(lengths)
    is_valid = np.ones(len(words), bool)
    for offset_from_end in range(1, n):
        is_valid[ends[lengths >= offset_from_end] - offset_from_end] = False
    for start in range(0, len(words) - n + 1, _SLICE_WORDS):
        end = min(start + _SLICE_WORDS, len(words) - n + 1)
        yield [
            words[start + position : end + position] for position in range(n)
        ], is_valid[start:end]


def _find_runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of consecutive equal rows."""
    is_run_start = np.ones(len(columns[0]), bool)
    is_run_start[1:] = reduce(
        np.logical_or, (column[1:] != column[:-1] for column in columns)
    )
    run_starts = np.flatnonzero(is_run_start)
    return run_starts, np.diff(run_starts, append=len(is_run_start))


def _merge_bucket_counts(buckets: DataFrame, n: int) -> DataFrame:
    """Merge partial counts into one row per n-gram with its total `count`, pruning singletons above order 1."""
    key_columns = _key(n)

    def merge_counts(bucket: pa.Table) -> pa.Table:
        counts = pa.table(
            {
                name: _unpack_longs(bucket[name].combine_chunks())
                for name in (*key_columns, "count")
            }
        )
        sums = counts.group_by(key_columns, use_threads=False).aggregate(
            [("count", "sum")]
        )
        sums = sums.select([*key_columns, "count_sum"]).rename_columns(
            [*key_columns, "count"]
        )
        return sums.filter(pc.greater_equal(sums["count"], min(n, 2)))

    return buckets.groupBy("bucket").applyInArrow(
        merge_counts, ", ".join(f"{name} long" for name in (*key_columns, "count"))
    )


def _with_gains(
    counts: DataFrame,
    shorter: DataFrame,
    n: int,
    alpha: float,
    leave_one_out: int,
    range_filter: Column,
) -> DataFrame:
    """Return each n-gram's `count`, its log `score`, and its `gain` over the backed-off score."""
    key_columns = _key(n)
    contexts = shorter.select(*key_columns[:-1], "count").toDF(
        *key_columns[:-1], "context_count"
    )
    suffixes = shorter.select(*key_columns[:-1], "score").toDF(
        *key_columns[1:], "shorter_score"
    )
    score = log10(
        (col("count") - leave_one_out) / (col("context_count") - leave_one_out)
    )
    gain = score - col("shorter_score") - math.log10(alpha)
    joined_df = (
        counts.filter(range_filter)
        .join(contexts.filter(range_filter), key_columns[:-1])
        .join(suffixes.filter(range_filter), key_columns[1:])
    )
    return joined_df.select(
        *key_columns, "count", _to_fixed_point(gain).alias("gain"), score.alias("score")
    )


def _total_count(counts: DataFrame) -> int:
    return counts.agg(F.sum("count")).first()[0] or 1


def _to_fixed_point(gain: Column) -> Column:
    return rint(gain / _GAIN_UNIT).cast("long")


def _with_join_key(table: DataFrame, n: int) -> DataFrame:
    return table.withColumn("key", xxhash64(*_key(n)))


def _sum_gains_by_document(
    texts: DataFrame, table: DataFrame, n: int, block_bytes: int
) -> DataFrame:
    """Return partial sums per `row` of the n-gram `gain` and of `known`, the number of matches above order 1."""

    def sum_by_row(matched_df: DataFrame) -> DataFrame:
        return matched_df.groupBy("row").agg(
            F.sum("gain").alias("gain"), count_if(lit(n > 1)).alias("known")
        )

    ngrams = _explode_ngrams(texts, n)
    n_rows, total, min_count = table.agg(
        count("*"), F.sum("count"), F.min("count")
    ).first()
    # Fewer than `rows_per_block` n-grams can exceed `max_rare_count`, which bounds the broadcast size.
    rows_per_block = block_bytes // _ROW_BYTES
    max_rare_count = (total or 0) // rows_per_block
    is_frequent = col("count") > max_rare_count
    frequent_gains, rare_gains = (
        table.filter(condition).select("key", "gain")
        for condition in (is_frequent, ~is_frequent)
    )
    frequent_gains = _stored(frequent_gains)
    partial_sums = sum_by_row(ngrams.join(broadcast(frequent_gains), "key"))

    if n_rows and min_count <= max_rare_count:
        n_partitions = max(
            int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions")),
            n_rows // rows_per_block,
        )
        rare_ngrams = ngrams.join(broadcast(frequent_gains), "key", "left_anti")
        for range_filter in _hash_partition_filters(["key"], n):
            probe_df, build_df = (
                df.filter(range_filter).repartition(n_partitions, "key")
                for df in (rare_ngrams, rare_gains)
            )
            partial_sums = partial_sums.union(
                _stored(sum_by_row(probe_df.join(build_df.hint("shuffle_hash"), "key")))
            )
    return partial_sums


def _stored(rows: DataFrame) -> DataFrame:
    """Materialize the rows compressed on disk, deleting their shuffle files immediately instead of waiting for GC."""
    conf = rows.sparkSession.conf
    unset_keys = [name for name in _STEP_SETTINGS if conf.get(name, None) is None]
    for name in unset_keys:
        conf.set(name, _STEP_SETTINGS[name])
    try:
        return workspace.spool(rows)
    finally:
        for name in unset_keys:
            conf.unset(name)
