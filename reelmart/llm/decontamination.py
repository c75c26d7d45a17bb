"""Detect benchmark contamination in training documents with spaced seeds, using only built-in functions.

A mask such as ``1110111`` hashes the words at its ones and skips those at its zeros, so a passage still matches when
a word has been substituted. Seeds are extracted at every word position on both sides and used as the join key. Each
hit is then verified by comparing the surrounding text word by word.

Most training seeds do not occur in any benchmark. A bounded-size Bloom filter drops them during the scan, so the
join shuffles only candidate hits, regardless of the size of either side.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmart.functions.values import unique_column_name
from reelmart.operators.bloom import bloom_prefilter, bloom_anti_join
from reelmart.operators.skew import salted_join
from reelmart.scratch import materialize, staging

WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"


@dataclass(frozen=True)
class OverlapRule:
    """Defines an overlap as ``window`` aligned words around a seed, of which at least ``min_equal`` match.

    The defaults extend the standard 13-gram rule by allowing up to seven substitutions between the matching words.
    For any three substitutions, at least one mask avoids them all; the masks also match if every third or fourth word
    is substituted. Short items need only 80% of their words to match, but never fewer than ``min_item_words``.
    """

    masks: tuple[str, ...] = ("111111", "1110111", "11011011")
    window: int = 20
    min_equal: int = 13
    min_item_words: int = 8

    def __post_init__(self) -> None:
        if not self.masks or any(
            set(mask) - {"0", "1"} or mask != mask.strip("0") or not mask
            for mask in self.masks
        ):
            raise ValueError(
                "A mask consists of ones and zeros, and starts and ends with a one"
            )
        if (
            not max(map(len, self.masks)) <= self.window <= 32
            or not 0 < self.min_equal <= self.window
        ):
            raise ValueError(
                "The window must hold every mask and the equal words, and at most 32 words"
            )

    @property
    def reach(self) -> int:
        """The maximum number of words that can precede a seed in a window containing it."""
        return self.window - min(map(len, self.masks))


def find_benchmark_overlaps(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Return one row per overlapping pair of document ``(doc_id, text)`` and benchmark item ``(item_id, text)``.

    Columns: ``doc_id``, ``text_hash`` (distinguishes texts that share an id), ``item_id``, ``start_word`` and
    ``end_word`` (the zero-based, end-exclusive span of matching words across all overlaps), and ``matched_words``
    (the count in the best window). Case, punctuation and whitespace are ignored. Null and empty texts never
    match, null ids are treated like any other id, and duplicate rows on either side count once.
    """
    with staging(docs.sparkSession, "decontamination") as stage:
        item_seeds = _extract_seeds(
            benchmark.select("item_id", "text"), rule
        ).withColumn("item_context", _seed_context(rule))
        item_seeds = stage(
            item_seeds.select(
                "seed", "item_id", "item_context", F.col("length").alias("item_length")
            ).distinct()
        )
        texts = docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
        candidates = bloom_prefilter(
            _extract_seeds(texts, rule), item_seeds, "seed", item_seeds.count()
        )
        candidates = stage(
            candidates.select(
                "seed",
                "doc_id",
                "text_hash",
                "position",
                _seed_context(rule).alias("context"),
            )
        )
        overlaps = _verify_hits(
            salted_join(
                candidates, item_seeds, "seed", spread=F.hash("doc_id", "position")
            ),
            rule,
        )
        return materialize(
            overlaps.groupBy("doc_id", "text_hash", "item_id").agg(
                F.min("start_word").alias("start_word"),
                F.max("end_word").alias("end_word"),
                F.max("matched_words").alias("matched_words"),
            )
        )


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Add a ``contaminated`` flag and an ``overlaps`` array of ``find_benchmark_overlaps`` results, sorted by item."""
    join_key = unique_column_name(docs, "document")
    overlap = F.struct("item_id", "start_word", "end_word", "matched_words")
    overlaps_by_doc = find_benchmark_overlaps(docs, benchmark, rule).groupBy(
        F.struct("doc_id", "text_hash").alias(join_key)
    )
    overlaps_by_doc = materialize(
        overlaps_by_doc.agg(F.sort_array(F.collect_list(overlap)).alias("overlaps"))
    )
    joined = (
        docs.drop("overlaps", "contaminated")
        .withColumn(join_key, _document_key())
        .join(overlaps_by_doc, join_key, "left")
        .drop(join_key)
    )
    return joined.withColumns(
        {
            "contaminated": F.isnotnull("overlaps"),
            "overlaps": F.coalesce("overlaps", F.array()),
        }
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Return the rows of ``docs`` that do not overlap any benchmark item, unchanged. An empty benchmark drops nothing.

    Clean documents are not shuffled, except for a few Bloom filter false positives.
    """
    contaminated_keys = find_benchmark_overlaps(docs, benchmark, rule).select(
        F.struct("doc_id", "text_hash").alias("document")
    )
    keyed_docs = docs.select(
        F.struct("*").alias("row"), _document_key().alias("document")
    )
    return bloom_anti_join(keyed_docs, contaminated_keys.distinct(), "document").select(
        "row.*"
    )


def _document_key() -> Column:
    return F.struct("doc_id", F.xxhash64("text").alias("text_hash"))


def _extract_seeds(texts: DataFrame, rule: OverlapRule) -> DataFrame:
    """Return one ``seed`` per word ``position`` and mask that fits there, along with the text's hashed ``words``.

    The words are padded with nulls, which never match, so that every position has a full-length context.
    """
    key_cols = [name for name in texts.columns if name != "text"]
    word_hashes = F.transform(
        F.regexp_extract_all(F.lower("text"), F.lit(WORD_PATTERN), 0),
        lambda word: F.hash(word),
    )
    left_pad, right_pad = (
        F.array_repeat(F.lit(None).cast("int"), count)
        for count in (rule.reach, rule.window)
    )
    # Emit the words through a generator so the optimizer does not re-tokenize the text for each reference to them.
    tokenized = texts.select(
        *key_cols,
        F.explode_outer(F.array(F.concat(left_pad, word_hashes, right_pad))).alias(
            "words"
        ),
    )
    tokenized = tokenized.withColumn(
        "length", F.size("words") - rule.reach - rule.window
    )
    positions = tokenized.withColumn(
        "position", F.explode_outer(F.sequence(F.lit(0), "length"))
    )

    def build_seed(mask_index: int, mask: str) -> Column:
        start = F.col("position") + rule.reach
        seed_words = [
            F.get("words", start + offset)
            for offset, bit in enumerate(mask)
            if bit == "1"
        ]
        return F.when(
            F.col("position") + len(mask) <= F.col("length"),
            F.xxhash64(F.lit(mask_index), *seed_words),
        )

    seeds = F.array(
        *(build_seed(mask_index, mask) for mask_index, mask in enumerate(rule.masks))
    )
    return positions.withColumn("seed", F.explode_outer(seeds)).filter(
        "seed IS NOT NULL"
    )


def _seed_context(rule: OverlapRule) -> Column:
    """Return the slice of words that covers every possible window around the seed."""
    return F.slice("words", F.col("position") + 1, rule.reach + rule.window)


def _verify_hits(hits: DataFrame, rule: OverlapRule) -> DataFrame:
    """Return one row per window around a hit that meets the match threshold.

    Bit ``i`` of ``equal`` is set if context word ``i`` matches.
    """
    match_mask_expr = " + ".join(
        f"if(context[{i}] = item_context[{i}], {1 << i}L, 0L)"
        for i in range(rule.reach + rule.window)
    )
    window_masks = F.array(
        *(
            F.lit((2**rule.window - 1) << start).cast("long")
            for start in range(rule.reach + 1)
        )
    )
    min_matches = F.expr(
        f"least({rule.min_equal}, greatest(item_length - item_length div 5, {rule.min_item_words}))"
    )
    return (
        hits.withColumn("equal", F.expr(match_mask_expr))
        .withColumn("window", F.explode(window_masks))
        .withColumn("equal", F.col("equal").bitwiseAND(F.col("window")))
        .withColumn("matched_words", F.bit_count("equal"))
        .filter(F.col("matched_words") >= min_matches)
        .withColumn(
            "start_word",
            F.expr(f"position - {rule.reach} + bit_count((equal & -equal) - 1)"),
        )
        .withColumn("end_word", F.expr(f"position - {rule.reach} + length(bin(equal))"))
    )
