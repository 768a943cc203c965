"""Document fingerprints from closed syncmers (Edgar, 2021), in built-in functions only.

A text is a string of symbols, by default its words. A k-mer, a run of ``k`` symbols, is a closed
syncmer or *anchor* if the smallest of its substrings of ``s`` symbols is its first or its last one.
Substrings are ordered by a hash, and the leftmost of equal ones is the smaller. Since that depends
on the k-mer alone, a passage has the same anchors wherever it stands. Consecutive anchors are at
most ``k - s`` symbols apart, so texts that share a run of ``2k - s - 1`` symbols share an anchor.
"""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerloom.operators.partitioning import salted_join

# Patterns for one symbol. In Thai to Myanmar, Khmer, kana and Han, which are written without
# spaces, every character counts as a word.
_UNSPACED_SCRIPT_RANGES = "\u0e00-\u109f\u1780-\u17ff\u3000-\u9fff"
WORD_PATTERN = rf"[^\s{_UNSPACED_SCRIPT_RANGES}]+|\S"
CHARACTER_PATTERN = r"(?s)."
K, S = 7, 2
_POSITION_BITS = 31


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)``, with ``value`` worked out once rather than for each element of an array."""
    return F.transform(F.array(value), body)[0]


def _closed_syncmer_starts(ranks: Column, reach: int) -> Column:
    """The starts of the windows of ``reach + 1`` ranks whose lowest lies at an edge, in order."""

    def lowest_toward(direction: int) -> Column:
        def is_lowest(rank: Column, at: Column) -> Column:
            # Nested this way, most positions are settled by their nearest neighbours. Beyond the
            # ends of the text a comparison is null, which rules the position out.
            beats = [
                rank < F.get(ranks, at + direction * step)
                for step in range(reach, 0, -1)
            ]
            return reduce(lambda farther, nearer: nearer & farther, beats)

        def start(rank: Column) -> Column:
            position = rank.bitwiseAND((1 << _POSITION_BITS) - 1).cast("int")
            return position if direction > 0 else position - reach

        return F.transform(F.filter(ranks, is_lowest), start)

    return F.sort_array(F.concat(lowest_toward(1), lowest_toward(-1)))


def anchors(
    text: Column | str, k: int = K, s: int = S, symbol: str = WORD_PATTERN
) -> Column:
    """A text's anchors in order, as structs of ``position`` (symbols before it) and ``hash``.

    A text without a closed syncmer, which can only be a short one, is its own single anchor. A null
    text counts as the empty one. Time and memory are linear in the length.
    """
    if not 0 < s < k:
        raise ValueError("syncmers need 0 < s < k")

    def of_symbols(symbols: Column) -> Column:
        def run(at: Column, length: int) -> Column:
            return F.concat_ws(
                " ", *[F.get(symbols, at + step) for step in range(length)]
            )

        def rank(at: Column) -> Column:
            return F.shiftleft(F.crc32(run(at, s)), _POSITION_BITS).bitwiseOR(at)

        def anchor(at: Column, kmer: Column) -> Column:
            return F.struct(at.alias("position"), F.xxhash64(kmer).alias("hash"))

        def hashed(starts: Column) -> Column:
            found = F.transform(starts, lambda at: anchor(at, run(at, k)))
            whole = anchor(F.lit(0), F.concat_ws(" ", symbols))
            return F.when(F.size(starts) > 0, found).otherwise(F.array(whole))

        ranks = F.transform(F.sequence(F.lit(0), F.size(symbols) - s), rank)
        starts = _let(ranks, lambda own: _closed_syncmer_starts(own, k - s))
        return _let(F.when(F.size(symbols) >= k, starts), hashed)

    return _let(
        F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(symbol), 0), of_symbols
    )


def anchors_to_hex(found: Column) -> Column:
    """Anchors as one string, with eight hexadecimal digits of each hash in turn."""
    return F.array_join(
        F.transform(found["hash"], lambda value: F.lpad(F.hex(value), 8, "0")), ""
    )


def jaccard_similarity(left: Column, right: Column) -> Column:
    """The Jaccard similarity of two texts' anchors, from 0 to 1. It is 1 for equal texts."""
    own, other = left["hash"], right["hash"]
    return F.size(F.array_intersect(own, other)) / F.size(F.array_union(own, other))


def compute_fingerprints(
    docs: DataFrame, k: int = K, s: int = S, symbol: str = WORD_PATTERN
) -> DataFrame:
    """``doc_id`` and ``anchors`` for every row, repeated or without an id too, with no shuffle."""
    return docs.select("doc_id", anchors("text", k, s, symbol).alias("anchors"))


def find_aligned_passages(
    pairs: DataFrame, prints: DataFrame, min_anchors: int = 2
) -> DataFrame:
    """Where the documents ``left_id`` and ``right_id`` of each pair hold the same text.

    Anchors that occur once in each of the two ``fingerprints`` are matched, and those that moved by
    the same ``shift`` form a passage. Returns the pair, the shift, ``n_anchors``, and the positions
    ``first_anchor`` and ``last_anchor`` in the left text. Repeated pairs and rows count once; pairs
    with a null or unknown id give nothing.
    """
    joined = pairs.select("left_id", "right_id").dropna().distinct()
    for side, other in (("left", "right"), ("right", "left")):
        own = prints.select(
            F.col("doc_id").alias(f"{side}_id"), F.col("anchors").alias(side)
        )
        joined = salted_join(joined, own, [f"{side}_id"], "inner", [f"{other}_id"])
    listed = joined.select(
        "left_id",
        "right_id",
        F.size("left").alias("n_left"),
        F.posexplode(F.concat("left", "right")),
    )

    def only_position(on_side: Column) -> Column:
        position = F.when(on_side, F.col("col.position"))
        return F.when(F.min(position) == F.max(position), F.min(position))

    is_left = F.col("pos") < F.col("n_left")
    matched = listed.groupBy("left_id", "right_id", "col.hash").agg(
        only_position(is_left).alias("left"), only_position(~is_left).alias("right")
    )
    return (
        matched.dropna()
        .groupBy("left_id", "right_id", (F.col("right") - F.col("left")).alias("shift"))
        .agg(
            F.count("*").alias("n_anchors"),
            F.min("left").alias("first_anchor"),
            F.max("left").alias("last_anchor"),
        )
        .filter(F.col("n_anchors") >= min_anchors)
    )
