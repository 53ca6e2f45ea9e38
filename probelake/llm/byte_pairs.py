"""Fast byte-level BPE encoding that produces the same token ids as the ``tokenizers`` library."""

import json
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from tokenizers import Tokenizer

from probelake.llm.arrays import get_binary_buffers, to_list_array, sizes_to_offsets
from probelake.llm.words import pretokenize

# The regex a byte-level pre-tokenizer uses to split text before applying merges.
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

# A space followed by Latin characters, whose categories are stable across Unicode versions. The
# length is capped because tiktoken is slow on very long words.
_PLAIN_WORD = r"^ [\n -~\x{C0}-\x{24F}]{0,99}[!-~\x{C0}-\x{24F}]$"


def _build_byte_decoder() -> dict[int, int]:
    """Map a vocabulary's placeholder code points (above 255) back to unprintable bytes."""
    unprintable = [
        byte for byte in range(256) if byte == ord(" ") or not chr(byte).isprintable()
    ]
    return {256 + index: byte for index, byte in enumerate(unprintable)}


def _extract_merge_ranks(config: dict) -> dict[bytes, int] | None:
    """Map token bytes to ids for plain byte-level BPE with ids in merge order, else return None."""
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported = [config[name] for name in ("normalizer", "truncation", "padding")]
    unsupported += [
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
    ]
    unsupported += [
        " " in token["content"] or token["rstrip"] for token in config["added_tokens"]
    ]
    if (
        model["type"] != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or any(unsupported)
    ):
        return None
    vocabulary = model["vocab"]
    merged_tokens = ["".join(pair).replace(" ", "") for pair in model["merges"]]
    if (np.diff([vocabulary[token] for token in merged_tokens]) <= 0).any():
        return None
    byte_decoder = _build_byte_decoder()
    tokens = [token for token in vocabulary if len(token) == 1] + merged_tokens
    return {
        token.translate(byte_decoder).encode("latin-1"): vocabulary[token]
        for token in tokens
    }


class BytePairEncoder:
    """A batch encoder equivalent to ``Tokenizer.encode(text, add_special_tokens=False)``.

    Each distinct word in a batch is encoded once. Plain Latin words use a ``tiktoken`` fast path
    with the same merges, and all other words fall back to the original tokenizer. If the tokenizer
    is not plain byte-level BPE, whole texts use the fallback.
    """

    def __init__(self, tokenizer_json: str):
        config = json.loads(tokenizer_json)
        self._json = tokenizer_json
        self._ranks = _extract_merge_ranks(config)
        self._added = [token["content"] for token in config["added_tokens"]]

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        return Tokenizer.from_str(self._json)

    @cached_property
    def _merger(self) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "plain words",
            pat_str=SPLIT_PATTERN,
            mergeable_ranks=self._ranks,
            special_tokens={},
        )

    @cached_property
    def _token_bytes(self) -> np.ndarray:
        return np.bincount([*self._ranks.values()], [*map(len, self._ranks)]).astype(
            np.int32
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text. ``texts`` must not contain nulls."""
        if not self._ranks:
            return self._by_tokenizer(texts)
        words = pretokenize(texts)
        distinct = words.distinct.cast(pa.string())
        is_plain = np.asarray(pc.match_substring_regex(distinct, _PLAIN_WORD))
        for token in self._added:
            is_plain = is_plain & ~np.asarray(pc.match_substring(distinct, token))
        ids = [
            self._by_ranks(distinct.filter(is_plain)),
            self._by_tokenizer(distinct.filter(~is_plain)),
        ]
        indices = (
            np.where(
                is_plain, np.cumsum(is_plain), is_plain.sum() + np.cumsum(~is_plain)
            )
            - 1
        )
        return words.spelled(pa.concat_arrays(ids).take(indices))

    def _by_tokenizer(self, texts: pa.Array) -> pa.ListArray:
        encodings = self._tokenizer.encode_batch_fast(
            texts.to_pylist(), add_special_tokens=False
        )
        return pa.array([encoding.ids for encoding in encodings], pa.list_(pa.int32()))

    def _by_ranks(self, words: pa.Array) -> pa.ListArray:
        """Encode plain words as one string, then split the ids per word by byte offset."""
        data, word_offsets = get_binary_buffers(words)
        ids = self._merger.encode_to_numpy(str(data, "utf-8"), disallowed_special=())
        token_offsets = sizes_to_offsets(self._token_bytes[ids])
        return to_list_array(
            ids.astype(np.int32), np.searchsorted(token_offsets, word_offsets)
        )
