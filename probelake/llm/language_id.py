"""Language identification by the nearest centroid of TF-IDF character n-gram vectors.

Each language has several centroids, fitted with spherical k-means, since its texts vary in style
and length. A text that is much further from its nearest centroid than is typical for its size is
rejected as gibberish or as a language that was not in the training data.
"""

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, create_map, isnotnull, lit, octet_length

from probelake.llm import arrays
from probelake.llm.corpus import in_fold, lot, read_documents, sanitize_text

UNDETERMINED = "und"

MAX_NGRAM_SIZE = 3
FEATURE_BITS = 16
CENTROIDS_PER_LANGUAGE = 4

# Centroids are initialized from a sample of about this many bytes of whole texts per language.
INIT_SAMPLE_BYTES = 2**20

# Reject a text whose cosine similarity is below this fraction of the expected value for its size.
REJECTION_THRESHOLD = 0.4

_NUM_FEATURES = 1 << FEATURE_BITS
_NUM_SIZE_BUCKETS = FEATURE_BITS + 1
_KMEANS_ITERATIONS = 8
_SLICE_BYTES = 2**20


def _normalize_char(character: str) -> int:
    """Return a letter's lowercase code point, -1 for a mark to drop, or 0 for a word separator."""
    if character.isalpha():
        return ord(character.lower()[0])
    return -unicodedata.category(character).startswith("M")


class _Vectors(NamedTuple):
    """One sparse vector per text, in CSR layout. A vector is empty iff its text has no letters."""

    features: np.ndarray
    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def counted(cls, texts: pa.Array) -> "_Vectors":
        """Count the hashed n-grams of letters and word boundaries in each text."""
        slices = arrays.slice_texts_by_bytes(texts, arrays.SMALL_SLICE_BYTES)
        parts = [_count_ngrams(texts[text_slice]) for text_slice in slices]
        features, counts, sizes = map(np.concatenate, zip(*parts))
        return cls(features, counts, arrays.sizes_to_offsets(sizes))

    def weighted(self, idf: np.ndarray) -> "_Vectors":
        """Apply sublinear TF-IDF weighting and L2 normalization."""
        values = (1 + np.log(self.values, dtype=np.float32)) * idf.take(self.features)
        norms = np.sqrt(arrays.row_sums(values**2, self.offsets))
        return self._replace(values=values / np.repeat(norms, np.diff(self.offsets)))

    def nearest(self, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the column index and cosine similarity of each text's nearest centroid."""
        rows = map(slice, self.offsets[:-1], self.offsets[1:])
        cosines = np.array(
            [
                self.values[row] @ centroids.take(self.features[row], axis=0)
                for row in rows
            ]
        )
        return cosines.argmax(axis=1), cosines.max(axis=1).clip(0, 1).astype(np.float64)

    def add_to(self, sums: np.ndarray, columns: np.ndarray) -> None:
        """Add each text's vector to its assigned column of ``sums``, in place."""
        flat_indices = self.features * sums.shape[1] + np.repeat(
            columns, np.diff(self.offsets)
        )
        np.add.at(sums.reshape(-1), flat_indices, self.values.astype(sums.dtype))

    def size_bands(self) -> np.ndarray:
        return np.log2(np.diff(self.offsets).clip(1)).astype(np.int64)


def _count_ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    code_points, offsets = arrays.decode_code_points(texts)
    boundaries = np.repeat(offsets, 2)[1:-1]
    letters = np.insert(
        arrays.map_code_points(code_points, _normalize_char), boundaries, 0
    )
    row_ids = np.repeat(np.arange(len(texts), dtype=np.uint32), np.diff(offsets) + 2)
    letters, row_ids = letters[letters >= 0].view(np.uint32), row_ids[letters >= 0]
    mask = np.append(
        True, (letters[1:] > 0) | (letters[:-1] > 0) | (row_ids[1:] != row_ids[:-1])
    )
    letters, row_ids = letters[mask], row_ids[mask]

    keys = []
    hashes = np.zeros_like(letters)
    has_letter = np.zeros(len(letters), bool)
    for shift in range(MAX_NGRAM_SIZE):
        count = len(letters[shift:])
        hashes = (
            (hashes[:count] ^ hashes[:count] >> 15) + letters[shift:] + 1
        ) * 0x9E3779B1
        has_letter = has_letter[:count] | (letters[shift:] > 0)
        is_valid = has_letter & (row_ids[:count] == row_ids[shift:])
        keys.append(
            (row_ids[:count] << FEATURE_BITS | hashes >> 32 - FEATURE_BITS)[is_valid]
        )
    keys = np.sort(np.concatenate(keys))
    starts = arrays.find_run_starts(keys)
    row_ids, features = np.divmod(keys[starts].astype(np.int64), _NUM_FEATURES)
    return (
        features,
        np.diff(starts, append=len(keys)),
        np.bincount(row_ids, minlength=len(texts)),
    )


def _normalize_columns(sums: np.ndarray) -> np.ndarray:
    return (sums / np.linalg.norm(sums, axis=0).clip(1e-30)).astype(np.float32)


@dataclass(frozen=True)
class LanguageModel:
    """Centroids labelled by language, with the expected cosine per size bucket in ``usual``."""

    languages: tuple[str, ...]
    idf: np.ndarray
    centroids: np.ndarray
    usual: np.ndarray

    def judge(
        self, texts: pa.Array, reject_below: float = REJECTION_THRESHOLD
    ) -> pa.StructArray:
        """Predict the language, score and rejection flag of each text. Texts must be non-null."""
        vectors = _Vectors.counted(texts).weighted(self.idf)
        nearest, cosines = vectors.nearest(self.centroids)
        has_letter = np.diff(vectors.offsets) > 0
        languages = pa.array([*self.languages, UNDETERMINED])
        languages = languages.take(np.where(has_letter, nearest, len(self.languages)))
        rejected = ~has_letter | (
            cosines < reject_below * self.usual[vectors.size_bands()]
        )
        fields = {"lang": languages, "score": cosines, "rejected": rejected}
        return pa.record_batch(fields).to_struct_array()


def _to_sparse_batch(totals: np.ndarray) -> pa.RecordBatch:
    nonzero_indices = np.flatnonzero(totals)
    return pa.record_batch({"cell": nonzero_indices, "total": totals[nonzero_indices]})


def _sum_across_partitions(
    texts: DataFrame, partition_fn: partial, size: int
) -> np.ndarray:
    """Sum the sparse arrays of length ``size`` that ``partition_fn`` yields for each partition."""
    entries = texts.mapInArrow(partition_fn, "cell long, total double")
    entries, totals = entries.groupBy("cell").sum("total").toArrow().columns
    return np.bincount(entries.to_numpy(), totals.to_numpy(), size)


def _count_document_frequencies(
    size: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    totals = np.zeros(size)
    for docs in arrays.split_text_batches(batches, _SLICE_BYTES):
        totals += np.bincount(_Vectors.counted(docs["text"]).features, minlength=size)
    yield _to_sparse_batch(totals)


def _accumulate_cluster_stats(
    model: LanguageModel, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Sum vectors by nearest same-language centroid, and cosines and counts by size bucket."""
    sums = np.zeros(model.centroids.shape)
    bucket_stats = np.zeros((2, _NUM_SIZE_BUCKETS))
    lang_cols = {
        lang: np.flatnonzero(np.equal(model.languages, lang))
        for lang in model.languages
    }
    centroids = {
        lang: model.centroids.take(columns, axis=1)
        for lang, columns in lang_cols.items()
    }
    for docs in arrays.split_text_batches(batches, _SLICE_BYTES):
        languages = docs["lang"].dictionary_encode()
        for lang_index, lang in enumerate(languages.dictionary.to_pylist()):
            texts = docs["text"].filter(languages.indices.to_numpy() == lang_index)
            vectors = _Vectors.counted(texts).weighted(model.idf)
            nearest, cosines = vectors.nearest(centroids[lang])
            vectors.add_to(sums, lang_cols[lang][nearest])
            bucket_stats[0] += np.bincount(
                vectors.size_bands(), cosines, _NUM_SIZE_BUCKETS
            )
            bucket_stats[1] += np.bincount(
                vectors.size_bands(), minlength=_NUM_SIZE_BUCKETS
            )
    yield _to_sparse_batch(np.append(sums, bucket_stats))


def _init_centroids(vectors: _Vectors, num_centroids: int) -> np.ndarray:
    """Sample initial centroids (one per column) as in k-means++, favouring longer texts."""
    centroids = np.zeros((_NUM_FEATURES, num_centroids), np.float32)
    rng = np.random.default_rng(0)
    for column in range(num_centroids):
        weights = (
            np.diff(vectors.offsets) * (1 - vectors.nearest(centroids)[1]) ** 2 + 1e-9
        )
        sampled_index = rng.choice(len(weights), p=weights / weights.sum())
        row = slice(*vectors.offsets[sampled_index : sampled_index + 2])
        centroids[vectors.features[row], column] = vectors.values[row]
    return centroids


def _fit_spherical_kmeans(
    texts: pa.Array, idf: np.ndarray, num_centroids: int
) -> np.ndarray:
    """Fit up to ``num_centroids`` centroids with spherical k-means."""
    if not len(texts):
        return np.zeros((_NUM_FEATURES, 1), np.float32)
    vectors = _Vectors.counted(texts).weighted(idf)
    assignments, _ = vectors.nearest(_init_centroids(vectors, num_centroids))
    for _ in range(_KMEANS_ITERATIONS):
        sums = np.zeros((_NUM_FEATURES, num_centroids))
        vectors.add_to(sums, assignments)
        centroids = np.ascontiguousarray(
            _normalize_columns(sums[:, np.unique(assignments)])
        )
        assignments, _ = vectors.nearest(centroids)
    return centroids


def _refine_model(model: LanguageModel, labelled: DataFrame) -> LanguageModel:
    """Run one k-means step over all texts and calibrate the expected cosine per size bucket."""
    num_entries = model.centroids.size
    totals = _sum_across_partitions(
        labelled,
        partial(_accumulate_cluster_stats, model),
        num_entries + 2 * _NUM_SIZE_BUCKETS,
    )
    centroids = _normalize_columns(totals[:num_entries].reshape(_NUM_FEATURES, -1))
    cosine_sums, counts = totals[num_entries:].reshape(2, -1)
    observed = np.flatnonzero(counts)
    # Below the smallest observed size, the cosine scales with the square root of the n-gram count.
    scale = np.sqrt(2.0 ** (np.arange(_NUM_SIZE_BUCKETS) - observed[0]).clip(max=0))
    expected = (
        np.interp(
            np.arange(_NUM_SIZE_BUCKETS),
            observed,
            cosine_sums[observed] / counts[observed],
        )
        * scale
    )
    return replace(model, centroids=centroids, usual=expected)


def train_language_model(
    docs: DataFrame,
    num_centroids: int = CENTROIDS_PER_LANGUAGE,
    sample_bytes: int = INIT_SAMPLE_BYTES,
) -> LanguageModel:
    """Train on all ``docs`` that have a non-null ``lang`` and at least one letter in ``text``.

    Centroids are initialized on a sample of about ``sample_bytes`` per language. Document
    frequencies, final centroids and expected cosines are computed from all texts. Rows are not
    deduplicated, and other columns are ignored. With no usable rows, the model only predicts ``und``.
    """
    labelled = docs.select("lang", sanitize_text().alias("text"))
    labelled = labelled.filter(isnotnull("lang") & col("text").rlike(r"\p{L}"))
    lang_stats = (
        labelled.groupBy("lang")
        .agg(F.count("*"), F.sum(octet_length("text")))
        .collect()
    )
    uncalibrated = np.zeros(_NUM_SIZE_BUCKETS)
    if not lang_stats:
        idf = np.ones(_NUM_FEATURES, np.float32)
        zero_centroid = np.zeros((_NUM_FEATURES, 1), np.float32)
        return LanguageModel((UNDETERMINED,), idf, zero_centroid, uncalibrated)
    doc_freqs = _sum_across_partitions(
        labelled.select("text"),
        partial(_count_document_frequencies, _NUM_FEATURES),
        _NUM_FEATURES,
    )
    idf = np.float32(
        1 + np.log((1 + sum(count for _, count, _ in lang_stats)) / (1 + doc_freqs))
    )

    fractions = create_map(
        *(lit(x) for lang, _, size in lang_stats for x in (lang, sample_bytes / size))
    )
    sampled_docs = labelled.filter(lot("text") < fractions[col("lang")])
    sample = sampled_docs.distinct().toArrow().sort_by("text")
    centroids_by_lang = {}
    for lang, _, _ in sorted(lang_stats):
        texts = sample.filter(pc.field("lang") == lang)["text"].combine_chunks()
        centroids_by_lang[lang] = _fit_spherical_kmeans(texts, idf, num_centroids)
    languages = tuple(
        lang for lang, centroids in centroids_by_lang.items() for _ in centroids.T
    )
    initial_model = LanguageModel(
        languages, idf, np.hstack([*centroids_by_lang.values()]), uncalibrated
    )
    return _refine_model(initial_model, labelled)


def identify_language(
    text: Column | str, model: LanguageModel, reject_below: float = REJECTION_THRESHOLD
) -> Column:
    """Classify the full text, returning a struct of ``lang``, cosine ``score`` and ``rejected``.

    A text that is null or has no letters is rejected as ``und`` with score 0. Any other text gets a
    trained language, even if rejected; ties go to the language that sorts first. As a column
    expression, it does not affect other columns and gives duplicate rows the same result.
    """
    predict = partial(model.judge, reject_below=reject_below)
    return_type = "struct<lang: string, score: double, rejected: boolean>"
    return arrays.map_texts(predict, sanitize_text(text), return_type, _SLICE_BYTES)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on three quarters of the documents and predict the language of every document."""
    docs = read_documents(spark, data_dir).withColumn("held_out", in_fold(4, 2))
    prediction = identify_language(
        "text", train_language_model(docs.filter("NOT held_out"))
    )
    return docs.select("doc_id", "held_out", prediction.alias("found")).selectExpr(
        "doc_id", "held_out", "found.lang AS lang_pred", "found.score", "found.rejected"
    )
