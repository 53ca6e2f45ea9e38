"""Toxicity scoring with a subsequence-kernel support vector machine (SVM).

A sentence is scored by its most toxic word or phrase, called its *witness* in the multiple-instance
SVM of Andrews et al. (2002). Labelled texts are split into sentences. All sentences of a clean text
are treated as clean, and the top-scoring few of a toxic text as toxic. Training alternates between
fitting the SVM to the witnesses and reselecting them. Logistic regression then maps a text's
highest margins to a score. The model detects insults obfuscated with gaps, punctuation or extra
letters, as well as those made up of individually harmless words.
"""

import unicodedata
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col

from probelake.llm import arrays
from probelake.llm.corpus import (
    in_fold,
    deduplicate_by_id,
    read_corpus,
    read_documents,
    sanitize_text,
)
from probelake.llm.string_kernel import SubsequenceKernel, WordSVM, train_svm
from probelake.llm.words import IndexedWords, split_on_whitespace
from probelake.schemas import INT, LONG
from probelake.scratch import stage_as_parquet
from probelake.sources.literals import literal_frame

_SENTENCE_END_PATTERN = r"[.?]\s+|\n"
_SPELLED_OUT_PATTERN = r"((?:^|\s)\pL)(?:[.?]\s+|\s*\n\s*)"
_SPACE = ord(" ")
_WORD_BATCH_SIZE = 2**16
_PHRASES_AT_ONCE = 2**18

# Longer runs of letters, such as text without spaces, may have word boundaries anywhere. Each of
# their letters is treated as a word, which produces overlapping phrases at every offset.
_MAX_WORD_LENGTH = 32

# Number of highest phrase margins used as features for each text.
_NUM_TOP_MARGINS = 3

# Witness threshold before the first SVM is fitted, as attribution per text containing the word.
_INITIAL_FLOOR = 0.1

# Number of attribution iterations, and the exponent that penalizes words also found in clean texts.
_ATTRIBUTION_PASSES = 4
_PURITY_POWER = 8

# Combined sample weight of an insult's misspellings, relative to the insult itself.
_MISSPELLING_WEIGHT = 0.5


@dataclass(frozen=True)
class ToxicityTrainingConfig:
    """Training settings. ``sample_texts`` and ``sample_bytes`` limit the sample size per label."""

    sample_texts: int = 3000
    sample_bytes: int = 10 * 2**20
    landmarks: int = 768
    examples: int = 6000
    passes: int = 3
    cost: float = 2.0
    kernel: SubsequenceKernel = SubsequenceKernel()


def _normalize_char(character: str) -> int:
    """Map a letter to its lowercase NFKC code point, a separator to a space, and the rest to 0 (drop)."""
    if character.isalpha():
        return ord(unicodedata.normalize("NFKC", character).lower()[0])
    return _SPACE if character.isspace() or character in ",;" else 0


def extract_normalized_words(texts: pa.Array) -> IndexedWords:
    """Tokenize texts into words, removing common obfuscations.

    "I.D.I.O.T", "i d i o t" and "idiooot" all become "idiot".
    """
    batches = arrays.slice_texts_by_bytes(texts, arrays.SMALL_SLICE_BYTES)
    return _index_normalized_words(texts[batch] for batch in batches)


def _index_normalized_words(batches: Iterable[pa.Array]) -> IndexedWords:
    words, offsets = zip(
        *(split_on_whitespace(_normalize_texts(texts)) for texts in batches)
    )
    encoded = pa.chunked_array(words).dictionary_encode()
    indices = np.concatenate(
        [chunk.indices for chunk in encoded.chunks] or [np.zeros(0, int)]
    )
    vocabulary = encoded.chunks[-1].dictionary if encoded.chunks else words[0]
    return IndexedWords(
        vocabulary,
        indices,
        arrays.sizes_to_offsets(np.concatenate([*map(np.diff, offsets)])),
    )


def _normalize_texts(texts: pa.Array) -> pa.Array:
    code_points, offsets = arrays.decode_code_points(texts)
    chars = np.insert(
        arrays.map_code_points(code_points, _normalize_char), offsets, ord("\n")
    )
    chars = chars[chars > 0]
    # Texts are now newline-delimited. Collapse runs of the same letter or of spaces.
    chars = chars[np.append(True, (chars[1:] != chars[:-1]) | (chars[1:] == ord("\n")))]
    # Merge three or more consecutive single-letter words into one word.
    is_separator = chars <= _SPACE
    is_single = np.pad(is_separator[:-2] & ~is_separator[1:-1] & is_separator[2:], 1)
    between_singles = np.pad(
        is_single[:-2] & (chars[1:-1] == _SPACE) & is_single[2:], 3
    )
    chars = chars[
        ~(between_singles[2:-2] & (between_singles[:-4] | between_singles[4:]))
    ]
    separators = np.flatnonzero(chars <= _SPACE)
    sizes = np.diff(separators) - 1
    split_positions = arrays.ranges(
        separators[:-1] + 2, np.where(sizes > _MAX_WORD_LENGTH, sizes - 1, 0)
    )
    normalized = str(np.insert(chars, split_positions, _SPACE), "utf-32-le")
    return pa.array(normalized.split("\n")[1:-1], pa.string())


def _split_sentences(texts: pa.Array) -> pa.ListArray:
    """Split texts into sentences, except after a single letter, which may be part of a spelled-out word."""
    # Each match consumes the space that the next one needs, so one pass only finds alternate letters.
    for _ in range(2):
        texts = pc.replace_substring_regex(texts, _SPELLED_OUT_PATTERN, r"\1 ")
    return pc.split_pattern_regex(texts, _SENTENCE_END_PATTERN)


def _count_phrases(
    boundaries: np.ndarray, sentence_offsets: np.ndarray, max_span: int
) -> np.ndarray:
    """Count the phrases that start at each word, given the word ``boundaries``.

    A phrase stays within one sentence. It either fits the maximum word length, or a subsequence of
    ``max_span`` characters can extend from its first word to its last. This ensures that every
    subsequence of a sentence is covered by a phrase.
    """
    length_stops = (
        np.searchsorted(boundaries, boundaries[:-1] + _MAX_WORD_LENGTH, "right") - 1
    )
    span_stops = np.searchsorted(boundaries, boundaries[1:] + max_span - 2, "right")
    stops = np.minimum(
        np.maximum(length_stops, span_stops),
        np.repeat(sentence_offsets[1:], np.diff(sentence_offsets)),
    )
    return stops - np.arange(len(stops))


class _PhraseScores(NamedTuple):
    """Tokenized texts, with the margin and word count of the top-scoring phrase starting at each word."""

    words: pa.Array
    offsets: np.ndarray
    margins: np.ndarray
    sizes: np.ndarray

    def peaks(self) -> np.ndarray:
        """Return the margins after non-maximum suppression, so that each insult counts once.

        A phrase that overlaps a higher-scoring one has its margin lowered to -1.
        """
        candidates = np.flatnonzero(self.margins > -1)
        covered = arrays.ranges(candidates, self.sizes[candidates])
        starts = np.repeat(candidates, self.sizes[candidates])
        max_margins = np.full(len(self.margins), -1.0)
        np.maximum.at(max_margins, covered, self.margins[starts])
        peaks = self.margins.copy()
        peaks[starts[max_margins[covered] > self.margins[starts]]] = -1
        return peaks

    def phrases(self, places: np.ndarray) -> pa.Array:
        sizes = self.sizes[places]
        words = self.words.take(arrays.ranges(places, sizes))
        return pc.binary_join(
            arrays.to_list_array(words, arrays.sizes_to_offsets(sizes)), ""
        )


def _score_phrases(svm: WordSVM, texts: pa.Array) -> Iterator[_PhraseScores]:
    """Score every phrase in ``texts``, yielding one result per batch of texts."""
    kernel, weight_table = svm.kernel, svm.table()
    for text_batch in arrays.slice_texts_by_bytes(texts, arrays.SMALL_SLICE_BYTES):
        sentences = _split_sentences(texts[text_batch])
        words, offsets = split_on_whitespace(_normalize_texts(sentences.flatten()))
        chars, boundaries = arrays.decode_code_points(words)
        counts = _count_phrases(boundaries, offsets, kernel.reach)
        products = np.zeros(len(words))
        sizes = np.zeros(len(words), int)
        for word_batch in arrays.slice_by_size(counts, _PHRASES_AT_ONCE):
            bounds = boundaries[
                word_batch.start : word_batch.stop + counts[word_batch].max()
            ]
            batch_inputs = (
                chars[bounds[0] : bounds[-1]],
                bounds - bounds[0],
                counts[word_batch],
            )
            products[word_batch], sizes[word_batch] = kernel.best_phrases(
                *batch_inputs, weight_table
            )
        yield _PhraseScores(
            words,
            offsets[arrays.get_list_offsets(sentences)],
            products + svm.bias,
            sizes,
        )


def _build_margin_features(margins: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Build per-text features: top margins, log total toxicity, log length and an intercept."""
    sizes = np.diff(offsets)
    candidates = np.flatnonzero(margins > -1)
    text_ids = np.searchsorted(offsets, candidates, "right") - 1
    excess = (margins[candidates] + 1).clip(max=2)
    order = np.lexsort((-excess, text_ids))
    text_ids, excess = text_ids[order], excess[order]
    ranks = np.arange(len(text_ids)) - np.searchsorted(text_ids, text_ids)
    top_margins = np.zeros((len(sizes), _NUM_TOP_MARGINS))
    top_margins[text_ids[ranks < _NUM_TOP_MARGINS], ranks[ranks < _NUM_TOP_MARGINS]] = (
        excess[ranks < _NUM_TOP_MARGINS]
    )
    total_toxicity = np.bincount(text_ids, (excess - 0.5).clip(0, 1), len(sizes))
    return np.column_stack(
        [
            top_margins,
            np.log1p(total_toxicity),
            np.log1p(sizes / 100),
            np.ones(len(sizes)),
        ]
    )


def _extract_text_features(svm: WordSVM, texts: pa.Array) -> np.ndarray:
    return np.vstack(
        [
            _build_margin_features(batch.peaks(), batch.offsets)
            for batch in _score_phrases(svm, texts)
        ]
    )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2


def _fit_logistic_regression(
    features: np.ndarray, toxic: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    penalty = np.diag([1.0] * (features.shape[1] - 1) + [0.01])
    coefficients = np.zeros(features.shape[1])
    for _ in range(25):
        scores = _sigmoid(features @ coefficients)
        gradient = features.T @ (weights * (scores - toxic)) + penalty @ coefficients
        hessian = features.T * (weights * scores * (1 - scores)) @ features + penalty
        coefficients -= np.linalg.solve(hessian, gradient)
    return coefficients


class ToxicityModel(NamedTuple):
    """A phrase-level SVM (``machine``) and text-level logistic regression coefficients (``curve``).

    If there is no SVM, every text is assigned the ``prior``.
    """

    machine: WordSVM | None = None
    curve: np.ndarray | None = None
    prior: float = 0.0

    def scores(self, texts: pa.Array) -> pa.Array:
        """Return the toxicity score of each text. ``texts`` must not contain nulls."""
        if self.machine is None:
            return pa.repeat(self.prior, len(texts))
        return pa.array(
            _sigmoid(_extract_text_features(self.machine, texts) @ self.curve)
        )


class _LabelledBatch(NamedTuple):
    """A batch of texts: the word, sentence and text ID at each position, and one label per text."""

    words: np.ndarray
    sentences: np.ndarray
    texts: np.ndarray
    toxic: np.ndarray

    def pairs(self, places: np.ndarray, toxic: bool) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct (text, word) pairs at the given positions in texts with this label."""
        places = places[self.toxic[self.texts[places]] == toxic]
        pairs = np.sort(self.texts[places].astype(np.int64) << 32 | self.words[places])
        return np.divmod(pairs[arrays.find_run_starts(pairs)], 2**32)

    def everywhere(self) -> np.ndarray:
        return np.arange(len(self.words))

    def witnesses(self, margins: np.ndarray, floor: float) -> np.ndarray:
        """Return the position of the top-scoring word in each sentence that inherits its text's label.

        All sentences of a clean text inherit the label. In a toxic text, the top-scoring sentence
        always does, and the next few do if their margins exceed ``floor``.
        """
        scores = margins[self.words]
        starts = arrays.find_run_starts(self.sentences)
        sizes = np.diff(starts, append=len(scores))
        positions = np.flatnonzero(
            scores == np.repeat(np.maximum.reduceat(scores, starts), sizes)
        )
        positions = positions[arrays.find_run_starts(self.sentences[positions])]
        positions = positions[np.lexsort((-scores[positions], self.texts[positions]))]
        text_ids = self.texts[positions]
        ranks = np.arange(len(text_ids)) - np.searchsorted(text_ids, text_ids)
        return positions[
            ~self.toxic[text_ids]
            | (ranks == 0)
            | (ranks < _NUM_TOP_MARGINS) & (scores[positions] > floor)
        ]


class _TrainingSample:
    """Labelled texts, split into sentences of word IDs and processed in batches.

    A phrase that is more predictive than its parts gets its own ID, inserted after its first word.
    """

    def __init__(self, texts: pa.Array, toxic: np.ndarray):
        sentences = _split_sentences(texts)
        self._firsts = arrays.get_list_offsets(sentences)
        self._toxic = toxic
        self.distinct, self.words, self._offsets = extract_normalized_words(
            sentences.flatten()
        )
        del sentences
        arrays.release_memory()
        self._count()
        self._add_phrases()
        self._count()

    def _count(self) -> None:
        self.text_offsets = self._offsets[self._firsts]
        self.in_toxic, self.in_clean = self.holders(_LabelledBatch.everywhere)

    def _add_phrases(self) -> None:
        vocab_chunks = [self.distinct]
        positions = [self.words[:0]]
        token_ids = [self.words[:0]]
        for phrases, starts, phrase_ids in self._telling_phrases():
            positions.append(starts)
            token_ids.append(phrase_ids + sum(map(len, vocab_chunks)))
            vocab_chunks.append(phrases)
        positions = np.concatenate(positions)
        self.distinct = pa.concat_arrays(vocab_chunks)
        self.words = np.insert(self.words, positions + 1, np.concatenate(token_ids))
        self._offsets = self._offsets + np.searchsorted(
            np.sort(positions), self._offsets
        )

    def _telling_phrases(self) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
        """Yield predictive n-grams for increasing n, as (phrases, start positions, phrase IDs).

        An n-gram is predictive if it occurs in multiple toxic texts and has higher toxicity odds
        than both of its (n-1)-grams. This requires each (n-1)-gram to occur in multiple toxic texts
        and at least one clean text, so only those are extended.
        """
        text_ids = arrays.offsets_to_row_indices(self.text_offsets)
        sentence_ids = arrays.offsets_to_row_indices(self._offsets)
        positions = np.arange(len(self.words), dtype=np.int32)
        phrase_ids = self.words
        phrases, last_words = self.distinct, self.distinct
        toxic_counts = self.in_toxic
        clean_counts = self.in_clean
        while len(positions):
            below_max_length = pc.utf8_length(phrases).to_numpy() < _MAX_WORD_LENGTH
            can_extend = ((toxic_counts > 1) & (clean_counts > 0) & below_max_length)[
                phrase_ids
            ]
            can_merge = can_extend[:-1] & can_extend[1:] & (np.diff(positions) == 1)
            can_merge &= np.diff(sentence_ids[positions]) == 0
            keys = (
                phrase_ids[:-1][can_merge].astype(np.int64) << 32
                | phrase_ids[1:][can_merge]
            )
            positions = positions[:-1][can_merge]
            toxic_keys, counts = np.unique(
                keys[self._toxic[text_ids[positions]]], return_counts=True
            )
            phrase_ids = (
                pc.index_in(keys, pa.array(toxic_keys[counts > 1]))
                .fill_null(-1)
                .to_numpy()
            )
            positions = positions[phrase_ids >= 0]
            phrase_ids = phrase_ids[phrase_ids >= 0]
            prefix_ids, suffix_ids = np.divmod(toxic_keys[counts > 1], 2**32)
            last_words = last_words.take(suffix_ids)
            odds = toxic_counts / (clean_counts + 1)
            phrases = pc.binary_join_element_wise(
                phrases.take(prefix_ids), last_words, ""
            )
            batch = _LabelledBatch(
                phrase_ids, sentence_ids[positions], text_ids[positions], self._toxic
            )
            toxic_counts, clean_counts = (
                np.bincount(
                    batch.pairs(batch.everywhere(), toxic)[1], minlength=len(phrases)
                )
                for toxic in (True, False)
            )
            is_predictive = toxic_counts / (clean_counts + 1) > np.maximum(
                odds[prefix_ids], odds[suffix_ids]
            )
            is_predictive &= toxic_counts > 1
            mask = is_predictive[phrase_ids]
            yield phrases.filter(is_predictive), positions[
                mask
            ], arrays.sizes_to_offsets(is_predictive)[phrase_ids[mask]]

    def _parts(self) -> Iterator[_LabelledBatch]:
        for batch in arrays.slice_by_size(np.diff(self.text_offsets), _WORD_BATCH_SIZE):
            text_offsets = self.text_offsets[batch.start : batch.stop + 1]
            sentence_offsets = self._offsets[
                self._firsts[batch.start] : self._firsts[batch.stop] + 1
            ]
            row_indices = arrays.offsets_to_row_indices(
                sentence_offsets
            ), arrays.offsets_to_row_indices(text_offsets)
            yield _LabelledBatch(
                self.words[text_offsets[0] : text_offsets[-1]],
                *row_indices,
                self._toxic[batch],
            )

    def holders(
        self, select_positions: Callable[[_LabelledBatch], np.ndarray]
    ) -> np.ndarray:
        """Return each word's toxic and clean document frequency, counting only selected positions."""
        counts = np.zeros((2, len(self.distinct)), np.int64)
        for batch in self._parts():
            positions = select_positions(batch)
            for row, toxic in zip(counts, (True, False)):
                np.add.at(row, batch.pairs(positions, toxic)[1], 1)
        return counts

    def blame(self) -> np.ndarray:
        """Estimate the number of toxic texts attributable to each word.

        Each toxic text distributes one unit of attribution across its words, weighted by their
        attribution so far. A word that only co-occurs with real insults ends up with almost none.
        """
        rates = (
            self.in_toxic / self._toxic.sum(),
            (self.in_clean + 0.5) / (~self._toxic).sum(),
        )
        purity = (rates[0] / (rates[0] + rates[1])) ** _PURITY_POWER
        attribution = self.in_toxic.astype(np.float64)
        for _ in range(_ATTRIBUTION_PASSES):
            weights = purity * np.sqrt(attribution) * attribution / (self.in_toxic + 1)
            attribution = np.zeros_like(attribution)
            for text_ids, word_ids in (
                batch.pairs(batch.everywhere(), True) for batch in self._parts()
            ):
                np.add.at(
                    attribution,
                    word_ids,
                    weights[word_ids]
                    / np.bincount(text_ids, weights[word_ids])[text_ids],
                )
        return attribution


def _top_positive_indices(values: np.ndarray, count: int) -> np.ndarray:
    """Return the indices of the ``count`` largest positive values."""
    order = np.argsort(-values, kind="stable")[:count]
    return order[values[order] > 0]


def _generate_misspellings(word: str) -> list[str]:
    """Generate variants of ``word`` with an out-of-vocabulary character at each inner position.

    Words longer than five letters also get variants with one inner letter deleted.
    """
    insertions = [f"{word[:i]}*{word[i:]}" for i in range(1, len(word))]
    return insertions + [
        word[:i] + word[i + 1 :] for i in range(2, len(word) - 1) if word[5:]
    ]


def _mine_hard_negatives(
    svm: WordSVM, clean_texts: pa.Array, count: int
) -> dict[str, int]:
    """Map the top ``count`` multi-word phrases to the number of texts where each is a local maximum."""
    tables = []
    for batch in _score_phrases(svm, clean_texts):
        positions = np.flatnonzero((batch.peaks() > -1) & (batch.sizes > 1))
        text_ids = np.searchsorted(batch.offsets, positions, "right")
        columns = [batch.phrases(positions), batch.margins[positions], text_ids]
        negatives = pa.table(columns, names=["phrase", "margin", "text"])
        tables.append(
            negatives.group_by(negatives.column_names, use_threads=False).aggregate([])
        )
    negatives = pa.concat_tables(tables).group_by(
        ["phrase", "margin"], use_threads=False
    )
    negatives = negatives.aggregate([("text", "count")])
    negatives = negatives.take(
        _top_positive_indices(negatives["margin"].to_numpy() + 1, count)
    )
    return dict(
        zip(negatives["phrase"].to_pylist(), negatives["text_count"].to_pylist())
    )


def _fit_multi_instance_svm(
    sample: _TrainingSample, clean_texts: pa.Array, config: ToxicityTrainingConfig
) -> WordSVM:
    """Train a multiple-instance SVM by alternating witness selection and model fitting."""
    rng = np.random.default_rng(0)
    landmarks_per_class = config.landmarks // 2
    margins = sample.blame() / (sample.in_toxic + sample.in_clean + 2)
    floor = _INITIAL_FLOOR
    clean_odds = sample.in_clean / (1 + sample.in_toxic)
    negative_ids = _top_positive_indices(
        clean_odds * rng.random(len(margins)), config.examples
    )
    svm, negative_phrases = None, {}
    for _ in range(config.passes):
        # Add hard negatives: adjacent harmless words that resemble an insult when concatenated.
        if svm:
            negative_phrases |= _mine_hard_negatives(
                svm, clean_texts, config.examples // config.passes
            )
        toxic_counts, clean_counts = sample.holders(
            partial(_LabelledBatch.witnesses, margins=margins, floor=floor)
        )
        hard_negative_ids = _top_positive_indices(
            (clean_counts > 0) * np.exp(margins), config.examples // config.passes
        )
        positive_ids = _top_positive_indices(toxic_counts, config.examples)
        negative_ids = np.union1d(negative_ids, hard_negative_ids)
        landmarks = sample.distinct.take(
            np.union1d(
                positive_ids[:landmarks_per_class],
                hard_negative_ids[:landmarks_per_class],
            )
        )
        # Augment the positives with misspellings, so that the decision boundary allows for them.
        frequent_ids = positive_ids[: landmarks_per_class // 2]
        variants = map(
            _generate_misspellings, sample.distinct.take(frequent_ids).to_pylist()
        )
        misspellings = pa.array(variants, pa.list_(pa.string()))
        sizes = np.diff(arrays.get_list_offsets(misspellings))
        variant_weights = np.repeat(
            _MISSPELLING_WEIGHT * toxic_counts[frequent_ids] / sizes.clip(1), sizes
        )
        words = [
            sample.distinct.take(positive_ids),
            misspellings.flatten(),
            sample.distinct.take(negative_ids),
        ]
        words.append(pa.array(list(negative_phrases), pa.string()))
        labels = np.repeat([1, 1, -1, -1], [len(group) for group in words])
        weights = [
            toxic_counts[positive_ids],
            variant_weights,
            sample.in_clean[negative_ids],
            list(negative_phrases.values()),
        ]
        costs = config.cost * np.concatenate(weights)
        svm = train_svm(
            config.kernel, pa.concat_arrays(words), labels, costs, landmarks
        )
        margins, floor = svm.margins(sample.distinct), 0.0
    return svm


def fit_toxicity(
    texts: pa.Array,
    toxic: np.ndarray,
    prior: float,
    config: ToxicityTrainingConfig = ToxicityTrainingConfig(),
) -> ToxicityModel:
    """Fit a model to sentences or whole texts sampled from a population with toxic rate ``prior``."""
    if toxic.all() or not toxic.any():
        return ToxicityModel(prior=prior)
    sample = _TrainingSample(texts, toxic)
    arrays.release_memory()
    if not sample.in_toxic.any():
        return ToxicityModel(prior=prior)
    svm = _fit_multi_instance_svm(sample, texts.filter(~toxic), config)
    features = _extract_text_features(svm, texts)
    arrays.release_memory()
    weights = np.where(toxic, prior / toxic.mean(), (1 - prior) / (~toxic).mean())
    return ToxicityModel(svm, _fit_logistic_regression(features, toxic, weights), prior)


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    config: ToxicityTrainingConfig = ToxicityTrainingConfig(),
) -> ToxicityModel:
    """Train a model on a bounded sample of whole ``docs``, joined to ``toxic`` labels on ``doc_id``.

    Null labels are ignored, and conflicting labels resolve to toxic. Null and duplicate IDs are
    handled by ``deduplicate_by_id``, and other columns are ignored. Unless both classes are present,
    the model scores every text as the fraction of toxic labels, or 0 if there are none.
    """
    texts = deduplicate_by_id(docs.select("doc_id", sanitize_text().alias("text")))
    labels = labels.groupBy("doc_id").agg(
        F.max(col("toxic").cast("int")).alias("toxic")
    )
    fingerprints = texts.selectExpr(
        "doc_id", "octet_length(text) AS size", "xxhash64(text) AS lot"
    )
    # Deduplicate identical texts, so that a large group of copies cannot dominate the sample.
    candidates = fingerprints.join(labels, "doc_id").groupBy("toxic", "lot", "size")
    candidates = stage_as_parquet(
        candidates.agg(F.min("doc_id").alias("doc_id")), "labelled"
    )
    counts = dict(candidates.groupBy("toxic").count().collect())
    sampled_rows = []
    for label in (0, 1):
        remaining_bytes = config.sample_bytes
        sorted_candidates = candidates.filter(col("toxic") == label).orderBy("lot")
        for row in sorted_candidates.take(config.sample_texts):
            if row["size"] <= remaining_bytes:
                remaining_bytes -= row["size"]
                sampled_rows.append((row["doc_id"], label))
    sampled_labels = broadcast(
        literal_frame(docs.sparkSession, sampled_rows, {"doc_id": LONG, "toxic": INT})
    )
    sample = texts.join(sampled_labels, "doc_id").select("text", "toxic").toArrow()
    sample = sample.sort_by([("text", "ascending"), ("toxic", "ascending")])
    arrays.release_memory()
    prior = counts.get(1, 0) / max(counts.get(0, 0) + counts.get(1, 0), 1)
    toxic = sample["toxic"].to_numpy() == 1
    return fit_toxicity(sample["text"].combine_chunks(), toxic, prior, config)


def toxicity_score(text: Column | str, model: ToxicityModel) -> Column:
    """Return the probability, from 0 to 1, that a whole text would be labelled toxic.

    Null and empty texts contain no toxic words and score like any short clean text. This column
    function does not affect other columns, and duplicate rows get the same score.
    """
    return arrays.map_texts(model.scores, sanitize_text(text), "double")


def score_document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's toxicity with a model trained on four of the five label folds."""
    docs = read_documents(spark, data_dir)
    held_out = in_fold(5, 0)
    model = train_toxicity_model(
        docs, read_corpus(spark, data_dir, "labels").filter(~held_out)
    )
    score = toxicity_score("text", model).alias("score")
    scored = docs.select("doc_id", held_out.alias("held_out"), score)
    return scored.withColumn("predicted", (col("score") >= 0.5).cast("int"))
