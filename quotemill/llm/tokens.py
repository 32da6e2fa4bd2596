"""Cached tokenization using a vocabulary file from the ``tokenizers`` library.

Most words in a text have been seen before. Texts are therefore split into segments at positions where the tokenizer
would split them anyway, each distinct segment is encoded once, and the token ids are reassembled.
"""

import os
from collections.abc import Callable, Sequence
from functools import partial
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import AddedToken, Tokenizer

from quotemill.llm.batches import to_binary_array, flatten_to_bytes, ragged_range

SLICE_BYTES = 2 << 20
_MAX_REMEMBERED_BYTES = 48 << 20
_PARTS_PER_CALL = 500
# A Unicode noncharacter, used as a delimiter so that one tokenizer call can encode many segments.
_SEPARATOR = "\ufdd0"
_PROBE = "It's a probe,  with\ttabs.\nNew lines \n\n and É, e\u0301. İ, 12,345.6 x..., 'll \u00a0 名 at the end. "
_PARTS = pa.schema({"slot": pa.uint32(), "part": pa.binary(), "ids": pa.binary()})
_SLOTS = 1 << 21
_BYTE_KEYS = np.random.default_rng(0).integers(_SLOTS, size=256)

_BYTES = np.arange(256)
_ASCII_LETTER = ((_BYTES | 32) >= ord("a")) & ((_BYTES | 32) <= ord("z"))
# UTF-8 lead bytes of non-whitespace characters. Non-ASCII whitespace starts with C2, E1, E2 or E3.
_VISIBLE = ((_BYTES > 32) & (_BYTES < 127)) | (
    (_BYTES > 0xC2) & ((_BYTES < 0xE1) | (_BYTES > 0xE3))
)


def get_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, defaulting to the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _load(definition: str, special_as_text: bool) -> Tokenizer:
    # Spark already runs one task per core.
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    tokenizer.encode_special_tokens = special_as_text
    return tokenizer


def _find_split_points(
    data: np.ndarray, offsets: np.ndarray, visible_bytes: np.ndarray
) -> np.ndarray:
    """Find splits before a word's leading space, between a word and a period or comma, and after a single newline."""
    is_visible = visible_bytes[data]
    is_split = np.zeros(len(data) + 1, bool)
    is_split[:-2] = (data[:-1] == ord(" ")) & is_visible[1:]
    is_split[1:-1] |= _ASCII_LETTER[data[:-1]] & (
        (data[1:] == ord(".")) | (data[1:] == ord(","))
    )
    is_split[2:-1] |= is_visible[:-2] & (data[1:-1] == ord("\n")) & is_visible[2:]
    # Ignore matches that span the boundary between two texts.
    for shift in (-1, 1):
        is_split[np.clip(offsets + shift, 0, len(data))] = False
    is_split[offsets] = True
    return np.flatnonzero(is_split)


def _hash_to_slots(segments: pa.Array) -> np.ndarray:
    """Compute a fast hash of each segment. It only prefilters cache lookups; segments are still compared in full."""
    data, offsets = flatten_to_bytes(segments)
    positions = ragged_range(np.ones(len(segments), np.int64), np.diff(offsets))
    return (
        np.add.reduceat(_BYTE_KEYS[data] * positions, offsets[:-1]) % _SLOTS
    ).astype(np.uint32)


class Encoder:
    """Per-process text encoder that caches the token ids of segments.

    By default, a special token's string is encoded as that token, as in ``tokenizers``. With ``special_as_text`` it
    is encoded as plain text, so a document cannot inject a false document boundary.

    Falls back to encoding whole texts if the tokenizer does not split a probe text at the expected positions.
    """

    def __init__(self, definition: str, end_id: int, special_as_text: bool = False):
        self._load = partial(_load, definition, special_as_text)
        self._tokenizer = self._load()
        # The tokenizer splits the text at special tokens, so whitespace next to one is not a word boundary.
        self._visible = _VISIBLE.copy()
        for token in self._tokenizer.get_added_tokens_decoder().values():
            self._visible[[token.content.encode()[0], token.content.encode()[-1]]] = (
                False
            )
        self._end_id = end_id
        self.id_limit = max(max(self._tokenizer.get_vocab().values()), end_id) + 1
        self._tokenizer.add_tokens([AddedToken(_SEPARATOR, normalized=False)])
        self._separator_id = self._tokenizer.token_to_id(_SEPARATOR)
        self._known = _PARTS.empty_table()
        probe_ids, _ = self._by_parts(pa.array([_PROBE]))
        self._cuts_at_words = (
            probe_ids.tolist()
            == self._tokenizer.encode(_PROBE, add_special_tokens=False).ids
        )

    def _singly(self, texts: Sequence[str]) -> list[bytes]:
        tokenizer = (
            self._load()
            if any(_SEPARATOR in text for text in texts)
            else self._tokenizer
        )
        return [
            np.array(
                tokenizer.encode(text, add_special_tokens=False).ids, "<u4"
            ).tobytes()
            for text in texts
        ]

    def _together(self, segments: Sequence[bytes]) -> list[bytes]:
        separator = _SEPARATOR.encode()
        ids = []
        for start in range(0, len(segments), _PARTS_PER_CALL):
            text = (
                separator.join(segments[start : start + _PARTS_PER_CALL]) + separator
            ).decode()
            ids.append(
                self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
                    0
                ].ids
            )
        flat_ids = np.fromiter(chain.from_iterable(ids), "<u4")
        separator_idx = np.flatnonzero(flat_ids == self._separator_id)
        if len(separator_idx) != len(segments):
            return self._singly([segment.decode() for segment in segments])
        packed_ids = np.delete(flat_ids, separator_idx).tobytes()
        offsets = [0, *((separator_idx - np.arange(len(separator_idx))) * 4).tolist()]
        return [packed_ids[start:end] for start, end in zip(offsets, offsets[1:])]

    def _ids_of(self, distinct_segments: pa.Array) -> pa.Array:
        """Return the token ids of each segment, calling the tokenizer only for cache misses."""
        if self._known.nbytes > _MAX_REMEMBERED_BYTES:
            self._known = _PARTS.empty_table()
        slots = _hash_to_slots(distinct_segments)
        slot_mask = np.zeros(_SLOTS, bool)
        slot_mask[slots] = True
        candidates = self._known.filter(slot_mask.take(self._known["slot"].to_numpy()))
        hit_idx = pc.index_in(candidates["part"], value_set=distinct_segments)
        cached_ids = candidates["ids"].filter(hit_idx.is_valid())
        hit_idx = hit_idx.drop_null().to_numpy()
        miss_idx = np.delete(np.arange(len(distinct_segments)), hit_idx)
        new_segments = distinct_segments.take(miss_idx)
        new_ids = pa.array(
            self._together(new_segments.to_numpy(zero_copy_only=False).tolist()),
            pa.binary(),
        )
        self._known = pa.concat_tables(
            [
                self._known,
                pa.table([slots[miss_idx], new_segments, new_ids], schema=_PARTS),
            ]
        )
        return pa.concat_arrays([*cached_ids.chunks, new_ids]).take(
            np.argsort(np.concatenate([hit_idx, miss_idx]))
        )

    def _by_parts(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, offsets = flatten_to_bytes(texts)
        split_points = _find_split_points(data, offsets, self._visible)
        segments = to_binary_array(data, split_points).dictionary_encode()
        ids, id_offsets = flatten_to_bytes(
            self._ids_of(segments.dictionary).take(segments.indices)
        )
        return ids.view("<u4"), id_offsets[np.searchsorted(split_points, offsets)] // 4

    def _by_texts(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids, offsets = flatten_to_bytes(
            pa.array(self._singly(texts.fill_null("").to_pylist()), pa.binary())
        )
        return ids.view("<u4"), offsets // 4

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids, with the end id appended to each text, and the offsets of the texts.

        Null and empty texts are both encoded as just the end id.
        """
        ids, offsets = (
            self._by_parts(texts) if self._cuts_at_words else self._by_texts(texts)
        )
        return np.insert(ids, offsets[1:], self._end_id), offsets + np.arange(
            len(offsets)
        )


def broadcast_encoder(
    spark: SparkSession, tokenizer_path: str, end_id: int, special_as_text: bool = False
) -> Callable[[], Encoder]:
    """Broadcast the tokenizer and return a getter for each Python worker's encoder. Executors do not need the file.

    Workers retain broadcast values between tasks, so the encoder and its segment cache are reused.
    """
    broadcast_state = spark.sparkContext.broadcast(
        {"definition": Path(tokenizer_path).read_text(encoding="utf-8")}
    )

    def get_encoder() -> Encoder:
        worker_state = broadcast_state.value
        if "encoder" not in worker_state:
            worker_state["encoder"] = Encoder(
                worker_state["definition"], end_id, special_as_text
            )
        return worker_state["encoder"]

    return get_encoder
