"""Encode and decode text with a SentencePiece BPE vocabulary.

Each word starts as a sequence of characters. A priority queue holds every pair of adjacent symbols
that forms a piece, ordered by the piece's score and then by position. The top pair is merged and
the two resulting pairs are enqueued, repeating until the queue is empty.
"""

import heapq
import re
from functools import partial
from itertools import groupby
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_join, arrow_udf, col, sha2, size
from sentencepiece import SentencePieceProcessor

from probelake.llm import arrays
from probelake.llm.corpus import read_documents, resolve_tokenizer_path, sanitize_text
from probelake.llm.words import IndexedWords, pretokenize

SENTENCEPIECE_MODEL = "piece_bpe_32k.model"
WORD_BOUNDARY_MARKER = "▁"

# Validate every Nth full text against sentencepiece, in addition to every word of an Arrow batch.
VALIDATION_INTERVAL = 16

# Maximum word length, in characters, for vectorized merging with one word per matrix row.
MATRIX_WIDTH = 48

_WORD_BATCH_SIZE = 2**13
_NO_PAIR = np.iinfo(np.int32).max
_VALIDATION_TEXT = (
    "  The Ａ unbelievable\tre-tokenization of 1234 naïve  words \U0001f9ec "
)


class PieceVocabulary:
    """The pieces and merge rules of a SentencePiece model file.

    The model must use BPE with byte fallback, prefix each text with a word boundary marker and
    apply no other normalization. Unsupported models raise ``ValueError``.
    """

    def __init__(self, model_path: str):
        self.library = processor = SentencePieceProcessor(
            model_proto=Path(model_path).read_bytes()
        )
        all_ids = list(range(processor.get_piece_size()))
        pieces = processor.id_to_piece(all_ids)
        self.size = len(pieces)
        self._is_byte = np.array(processor.is_byte(all_ids))
        self._is_control = np.array(processor.is_control(all_ids))
        is_normal = ~(self._is_byte | self._is_control | processor.is_unknown(all_ids))
        self._has_mark = is_normal & [
            piece.startswith(WORD_BOUNDARY_MARKER) for piece in pieces
        ]
        self._byte_ids = processor.piece_to_id(
            [f"<0x{byte:02X}>" for byte in range(256)]
        )

        piece_to_id = {pieces[id_]: int(id_) for id_ in np.flatnonzero(is_normal)}
        self._letters = {
            piece: id_ for piece, id_ in piece_to_id.items() if len(piece) == 1
        }
        merges = {
            piece_to_id[piece[:split]] << 32 | piece_to_id[piece[split:]]: id_
            for piece, id_ in piece_to_id.items()
            for split in range(1, len(piece))
            if piece[:split] in piece_to_id and piece[split:] in piece_to_id
        }
        _, rank_by_id = np.unique(
            np.negative(processor.get_score(all_ids)), return_inverse=True
        )
        self._pairs = pd.Index(list(merges), np.int64)
        self._merged = np.array(list(merges.values()), np.int32)
        # Looking up a pair with no merge rule returns -1, which indexes the trailing sentinel.
        self._turns = np.append(rank_by_id[self._merged], _NO_PAIR).astype(np.int32)
        self._surfaces = pa.array(map(self._surface, all_ids, pieces), pa.binary())

        self._words_stand_alone = not any(
            WORD_BOUNDARY_MARKER in piece.lstrip(WORD_BOUNDARY_MARKER)
            for piece in piece_to_id
        )
        is_supported = self._is_byte.sum() == 256 and self._letters.keys() >= {
            WORD_BOUNDARY_MARKER,
            *"".join(piece_to_id),
        }
        if not is_supported or self.encode(
            pa.array([_VALIDATION_TEXT])
        ).to_pylist() != processor.encode([_VALIDATION_TEXT]):
            raise ValueError(
                f"{model_path} is not an unnormalised BPE model with byte fallback"
            )

    def _surface(self, id_: int, piece: str) -> bytes:
        if self._is_byte[id_]:
            return bytes.fromhex(piece[3:5])
        if self._is_control[id_] or id_ == self.library.unk_id():
            return self.library.decode([id_]).encode()
        return piece.replace(WORD_BOUNDARY_MARKER, " ").encode()

    def _symbol(self, character: str) -> int:
        """Return a character's piece ID, or vocabulary size plus code point if it has none."""
        return self._letters.get(
            character.replace(" ", WORD_BOUNDARY_MARKER), self.size + ord(character)
        )

    def _find(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left.astype(np.int64) << 32 | right
        return self._pairs.get_indexer(keys.ravel()).reshape(keys.shape)

    def _merge_alone(self, word: np.ndarray) -> np.ndarray:
        """Apply BPE merges to one word of any length, using a heap and a doubly linked list."""
        symbols: list[int | None] = [*word.tolist(), None]
        next_pos = list(range(1, len(word) + 2))
        prev_pos = list(range(-1, len(word)))
        heap: list[tuple[int, ...]] = []

        def enqueue_pair(pos: int) -> None:
            left = symbols[pos]
            right = symbols[next_pos[pos]] if pos >= 0 else None
            if right is not None and (key := left << 32 | right) in self._pairs:
                pair_index = self._pairs.get_loc(key)
                entry = (
                    self._turns.item(pair_index),
                    pos,
                    left,
                    right,
                    self._merged.item(pair_index),
                )
                heapq.heappush(heap, entry)

        for pos in np.flatnonzero(self._find(word[:-1], word[1:]) >= 0).tolist():
            enqueue_pair(pos)
        while heap:
            _, pos, left, right, merged = heapq.heappop(heap)
            right_pos = next_pos[pos]
            if symbols[pos] == left and symbols[right_pos] == right:
                symbols[pos], symbols[right_pos] = merged, None
                next_pos[pos], prev_pos[next_pos[right_pos]] = next_pos[right_pos], pos
                enqueue_pair(prev_pos[pos])
                enqueue_pair(pos)
        return np.array(
            [[symbol for symbol in symbols if symbol is not None]], np.int32
        )

    def _merge_at(
        self,
        symbols: np.ndarray,
        ranks: np.ndarray,
        is_active: np.ndarray,
        positions: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Merge one pair per active row, update the adjacent merge ranks, and return those rows."""
        width = symbols.shape[1]
        indices = np.flatnonzero(is_active) * width + positions
        symbols, ranks = symbols.ravel(), ranks.ravel()
        symbols[indices] = self._merged[
            self._find(symbols[indices], symbols[indices + 1])
        ]
        ranks[indices] = _NO_PAIR
        with_prev = indices[positions > 0]
        with_next = indices[positions < width - 2]
        ranks[with_prev - 1] = self._turns[
            self._find(symbols[with_prev - 1], symbols[with_prev])
        ]
        ranks[with_next] = self._turns[
            self._find(symbols[with_next], symbols[with_next + 2])
        ]
        keep_mask = is_active.repeat(width)
        keep_mask[indices + 1] = False
        keep_indices = np.flatnonzero(keep_mask).reshape(len(indices), width - 1)
        return symbols.take(keep_indices), ranks.take(keep_indices)

    def _merge_together(
        self, char_ids: np.ndarray, offsets: np.ndarray
    ) -> list[tuple[np.ndarray, np.ndarray]]:
        """Apply BPE merges to all short words, returning (word indices, symbols) grouped by length.

        Each iteration adds the words of the current width, then shortens every unfinished word by
        one symbol. ``ranks[row, pos]`` is the merge rank of the pair starting at that position.
        """
        lengths, finished = np.diff(offsets), []
        rows = np.zeros(0, np.int64)
        symbols = ranks = np.zeros((0, MATRIX_WIDTH), np.int32)
        for width in range(MATRIX_WIDTH, 0, -1):
            new_rows = np.flatnonzero(lengths == width)
            new_symbols = char_ids[offsets[new_rows, None] + np.arange(width)]
            new_ranks = np.full(new_symbols.shape, _NO_PAIR, np.int32)
            new_ranks[:, :-1] = self._turns[
                self._find(new_symbols[:, :-1], new_symbols[:, 1:])
            ]
            rows = np.concatenate([rows, new_rows])
            symbols = np.vstack([symbols, new_symbols])
            ranks = np.vstack([ranks, new_ranks])
            best_positions = ranks.argmin(axis=1)
            is_active = ranks[np.arange(len(rows)), best_positions] != _NO_PAIR
            finished.append((rows[~is_active], symbols[~is_active]))
            rows = rows[is_active]
            symbols, ranks = self._merge_at(
                symbols, ranks, is_active, best_positions[is_active]
            )
        return finished

    def encode_words(self, words: pa.Array) -> pa.ListArray:
        """Encode words as token IDs. Each must be non-empty and include any leading space."""
        code_points, offsets = arrays.decode_code_points(words)
        char_ids = arrays.map_code_points(code_points, self._symbol)
        groups = self._merge_together(char_ids, offsets) + [
            (
                np.array([row]),
                self._merge_alone(char_ids[offsets[row] : offsets[row + 1]]),
            )
            for row in np.flatnonzero(np.diff(offsets) > MATRIX_WIDTH)
        ]
        symbols = np.concatenate([group.ravel() for _, group in groups])
        sizes = np.concatenate([np.full(*group.shape) for _, group in groups])
        order = np.argsort(np.concatenate([rows for rows, _ in groups]))
        return self._with_bytes(symbols, arrays.sizes_to_offsets(sizes)).take(order)

    def _with_bytes(self, symbols: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
        """Build token ID lists, applying UTF-8 byte fallback to out-of-vocabulary characters."""
        if symbols.max(initial=0) < self.size:
            return arrays.to_list_array(symbols, offsets)

        def encode_symbol(symbol: int) -> list[int]:
            if symbol < self.size:
                return [symbol]
            return [self._byte_ids[byte] for byte in chr(symbol - self.size).encode()]

        indices, distinct = pd.factorize(symbols)
        encoded_symbols = pa.array(
            map(encode_symbol, distinct.tolist()), pa.list_(pa.int32())
        )
        return IndexedWords(pa.array(distinct), indices, offsets).spelled(
            encoded_symbols
        )

    def encode(self, texts: pa.Array, check_every: int = 0) -> pa.ListArray:
        """Encode non-null texts as token IDs. See ``encode_pieces`` for validation details."""
        texts = texts.cast(pa.string())
        prefixed = pc.if_else(
            pc.equal(texts, ""), "", pc.binary_join_element_wise(" ", texts, "")
        )
        if self._words_stand_alone:
            words = pretokenize(prefixed)
        else:
            is_nonempty = np.asarray(pc.not_equal(prefixed, ""))
            words = IndexedWords(
                prefixed.filter(is_nonempty),
                np.arange(is_nonempty.sum()),
                arrays.sizes_to_offsets(is_nonempty),
            )
        encoded_words = self.encode_words(words.distinct)
        ids = words.spelled(encoded_words)
        if check_every:
            self._check_words(words.distinct, encoded_words)
            self._check_texts(texts[::check_every], ids[::check_every])
        return ids

    def _check_words(self, words: pa.Array, encoded_words: pa.ListArray) -> None:
        # Strip the leading space: sentencepiece adds it back, unless the remainder is empty.
        stripped = pc.binary_replace_slice(words, 0, 1, b"")
        nonempty_rows = np.flatnonzero(pc.binary_length(stripped))
        for rows in np.array_split(
            nonempty_rows, 1 + len(nonempty_rows) // _WORD_BATCH_SIZE
        ):
            expected = self.library.encode(
                stripped.take(rows).to_pylist(), num_threads=1
            )
            if not encoded_words.take(rows).equals(
                pa.array(expected, encoded_words.type)
            ):
                raise ValueError(
                    "a word's pieces differ from those of the sentencepiece library"
                )

    def _check_texts(self, texts: pa.Array, ids: pa.ListArray) -> None:
        expected = self.library.encode(texts.to_pylist(), num_threads=1)
        decoded = [self.library.decode(row) for row in expected]
        if (
            not ids.equals(pa.array(expected, ids.type))
            or self.decode(ids).to_pylist() != decoded
        ):
            raise ValueError(
                "the pieces of a text differ from those of the sentencepiece library"
            )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of token IDs, stripping the leading space added during encoding."""
        flat_ids = ids.flatten()
        offsets = arrays.get_list_offsets(ids)
        id_values = flat_ids.fill_null(-1).to_numpy()
        if ((id_values < 0) | (id_values >= self.size)).any():
            raise ValueError(f"ids must be from 0 to {self.size - 1}")
        data, byte_offsets = arrays.get_binary_buffers(self._surfaces.take(flat_ids))
        decoded = arrays.to_binary_array(data, byte_offsets[offsets])
        has_prefix = np.zeros(len(ids), bool)
        is_nonempty = np.diff(offsets) > 0
        has_prefix[is_nonempty] = self._has_mark[id_values[offsets[:-1][is_nonempty]]]
        decoded = pc.if_else(
            has_prefix, pc.binary_replace_slice(decoded, 0, 1, b""), decoded
        )
        if not self._is_control[id_values].any() and _is_utf8(decoded):
            return decoded.view(pa.string())
        return pa.array(
            [self._decode_odd(row or []) for row in ids.to_pylist()], pa.string()
        )

    def _decode_odd(self, ids: list[int]) -> str:
        """Decode a token sequence that the encoder would never produce.

        Control tokens are dropped and each invalid UTF-8 byte is replaced with U+FFFD.
        """
        runs = [
            b"".join(self._surfaces[id_].as_py() for id_ in run).decode(
                errors="surrogateescape"
            )
            for _, run in groupby(ids, self._is_byte.item)
        ]
        first_id = next((id_ for id_ in ids if not self._is_control[id_]), None)
        text = re.sub("[\udc80-\udcff]", "�", "".join(runs))
        return text[1:] if first_id is not None and self._has_mark[first_id] else text


def _is_utf8(values: pa.Array) -> bool:
    try:
        values.cast(pa.string())
    except pa.ArrowInvalid:
        return False
    return True


def encode_pieces(
    text: Column | str,
    vocabulary: PieceVocabulary,
    check_every: int = VALIDATION_INTERVAL,
) -> Column:
    """Encode text as token IDs, without BOS or EOS. Null or empty text yields an empty array.

    Every distinct word in each Arrow batch is validated against the sentencepiece library, which
    covers all merges. Every ``check_every``-th text is also validated in full, which covers
    pre-tokenization and decoding. A mismatch fails the job; ``check_every=0`` disables both checks.
    As a column function, it leaves other columns unchanged and encodes duplicate rows identically.
    """
    encode = partial(vocabulary.encode, check_every=check_every)
    return arrays.map_texts(encode, sanitize_text(text), "array<int>")


def decode_pieces(ids: Column | str, vocabulary: PieceVocabulary) -> Column:
    """Decode ``ids`` to text. A null array yields an empty string; an invalid ID fails the job."""

    def decode(id_lists: pa.Array) -> pa.Array:
        sizes = np.diff(arrays.get_list_offsets(id_lists))
        chunks = arrays.slice_by_size(sizes, arrays.SLICE_BYTES // 8)
        return pa.concat_arrays(
            [vocabulary.decode(id_lists[chunk]) for chunk in chunks]
        )

    # Mark as nondeterministic, or Spark would fuse this with the encoding UDF and encode twice.
    return arrow_udf(decode, "string").asNondeterministic()(ids)


def round_trip(
    text: Column | str,
    vocabulary: PieceVocabulary,
    check_every: int = VALIDATION_INTERVAL,
) -> Column:
    """Return a struct of token ``ids``, as from ``encode_pieces``, and their ``decoded`` text.

    Uses a single UDF, since chaining the two column functions needs two Python workers per task.
    """

    def encode_and_decode(texts: pa.Array) -> pa.Array:
        ids = vocabulary.encode(texts, check_every)
        return pa.StructArray.from_arrays(
            [ids, vocabulary.decode(ids)], ["ids", "decoded"]
        )

    return_type = "struct<ids: array<int>, decoded: string>"
    return arrays.map_texts(
        encode_and_decode, sanitize_text(text), return_type, arrays.SLICE_BYTES // 2
    )


def summarize_round_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token IDs and decoded text."""
    round_trip_col = round_trip(
        "text", PieceVocabulary(resolve_tokenizer_path(SENTENCEPIECE_MODEL))
    ).alias("trip")
    ids_csv = array_join(col("trip.ids").cast("array<string>"), ",")
    return (
        read_documents(spark, data_dir)
        .select("doc_id", round_trip_col)
        .select(
            "doc_id",
            size("trip.ids").cast("long").alias("n_tokens"),
            sha2(ids_csv, 256).alias("ids_sha256"),
            sha2("trip.decoded", 256).alias("decoded_sha256"),
        )
    )
