"""Document fingerprinting by winnowing (Schleimer, Wilkerson and Aiken, 2003) in pure Spark SQL.

Every word n-gram is hashed, and the minimum hash in each sliding window is kept along with its
position (the rightmost on ties). Two texts that share ``ngram_size + window_size - 1`` consecutive
words are therefore guaranteed to share a hash, and the positions locate the match.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_intersect,
    array_join,
    array_min,
    array_position,
    array_repeat,
    array_union,
    coalesce,
    concat,
    greatest,
    least,
    lit,
    lower,
    regexp_extract_all,
    reverse,
    shiftleft,
    size,
    struct,
    transform,
    try_divide,
    xxhash64,
)

NGRAM_SIZE = 4
WINNOW_WINDOW_SIZE = 5

# Thai, Lao, kana and Han are written without spaces, so each character is treated as a word.
_UNSEGMENTED_SCRIPT_RANGES = r"฀-໿぀-鿿"
WORD_PATTERN = (
    rf"[^\s\p{{Punct}}{_UNSEGMENTED_SCRIPT_RANGES}]+|[{_UNSEGMENTED_SCRIPT_RANGES}]"
)


def _bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if lambdas in ``func`` reuse it."""
    return transform(array(value), func)[0]


def _hash_ngrams(word_hashes: Column, ngram_size: int) -> Column:
    """Compute each n-gram's rolling shift-and-XOR hash. Short input is padded to one n-gram."""
    num_ngrams = greatest(
        size(word_hashes) - ngram_size + 1, least(size(word_hashes), lit(1))
    )

    def hash_all(padded: Column) -> Column:
        def hash_ngram(first_hash: Column, start: Column) -> Column:
            acc = first_hash
            for offset in range(1, ngram_size):
                acc = shiftleft(acc, 1).bitwiseXOR(padded[start + offset])
            return acc

        return transform(F.slice(padded, 1, num_ngrams), hash_ngram)

    return _bind_once(
        concat(word_hashes, array_repeat(lit(0).cast("long"), ngram_size - 1)), hash_all
    )


def _winnow(hashes: Column, window_size: int) -> Column:
    """Select each window's rightmost minimum hash and its position. Short input is one window."""
    starts = F.slice(hashes, 1, greatest(size(hashes) - window_size + 1, lit(1)))
    reversed_windows = transform(
        starts, lambda _, i: reverse(F.slice(hashes, i + 1, window_size))
    )
    positions = transform(
        reversed_windows,
        lambda window, i: i + size(window) - array_position(window, array_min(window)),
    )
    return transform(
        array_distinct(positions),
        lambda position: struct(
            hashes[position].alias("hash"), position.alias("position")
        ),
    )


def fingerprint(
    text: Column | str,
    ngram_size: int = NGRAM_SIZE,
    window_size: int = WINNOW_WINDOW_SIZE,
) -> Column:
    """Return the winnowed (``hash``, ``position``) pairs of a text, ordered by position.

    Positions are zero-based word offsets. Case, whitespace and ASCII punctuation are ignored. Text
    too short to fill a window yields one pair; text that is null or has no words yields none. The
    result is a deterministic column expression that does not affect other columns.
    """
    lowercased = lower(coalesce(text, lit("")))
    words = regexp_extract_all(lowercased, lit(WORD_PATTERN), 0)
    word_hashes = transform(words, lambda word: xxhash64(word))
    ngram_hashes = _bind_once(
        word_hashes, lambda hashes: _hash_ngrams(hashes, ngram_size)
    )
    return _bind_once(ngram_hashes, lambda hashes: _winnow(hashes, window_size))


def format_fingerprint(pairs: Column | str) -> Column:
    """Format a fingerprint as space-separated ``HASH@POSITION`` entries with hex hashes."""

    def format_pair(pair: Column) -> Column:
        return concat(F.hex(pair["hash"]), lit("@"), pair["position"].cast("string"))

    return array_join(transform(pairs, format_pair), " ")


def jaccard_similarity(left: Column, right: Column) -> Column:
    """Return the Jaccard similarity of two fingerprints' hashes, or 1 if both are empty."""
    intersection_size = size(array_intersect(left["hash"], right["hash"]))
    union_size = size(array_union(left["hash"], right["hash"]))
    return coalesce(try_divide(intersection_size, union_size), lit(1.0))


def shared_positions(left: Column, right: Column) -> Column:
    """Return the word positions in ``left`` whose hashes also appear in ``right``."""

    def get_positions(shared: Column) -> Column:
        return F.filter(left, lambda pair: array_contains(shared, pair["hash"]))[
            "position"
        ]

    return _bind_once(array_intersect(left["hash"], right["hash"]), get_positions)
