"""Token ids of whole texts by a byte-level BPE vocabulary.

No token of such a vocabulary reaches across a single space in front of a word,
so text can be cut there and each piece encoded alone. A slice of texts holds
most of its words many times; each is encoded once and copied with array
operations.
"""

from __future__ import annotations

import base64
import os
import re

import numpy as np
import pyarrow as pa

from facturo.llm.words import as_texts, range_hashes

VOCABULARY = "byte_bpe_50k.tiktoken"
END_OF_TEXT = 50256
END_OF_TEXT_MARKER = b"<|endoftext|>"
SLICE_BYTES = 1 << 24
# How the vocabulary's training text was split before merging bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Bytes that are white space or may begin a white-space character.
_MAYBE_SPACE = np.isin(
    np.arange(256), [*range(0x09, 0x0E), *range(0x1C, 0x21), 0xC2, 0xE1, 0xE2, 0xE3]
)


def read_vocabulary(folder: str | None = None) -> bytes:
    """Read the rank file from ``folder``, by default the one ``TOKENIZER_DIR`` names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY), "rb") as file:
        return file.read()


class Encoder:
    """Encodes slices of texts.

    The end-of-text marker inside a text is ordinary text or, with ``markers``, the one id ``END_OF_TEXT``.
    """

    def __init__(self, vocabulary: bytes, markers: bool = False):
        import tiktoken

        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, vocabulary.splitlines())}
        self._encoding = tiktoken.Encoding(VOCABULARY, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self._markers = markers
        self._length = np.zeros(max(ranks.values()) + 1, dtype=np.int64)
        self._length[list(ranks.values())] = [len(token) for token in ranks]

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids of all texts in a row and where each text's ids begin."""
        texts = as_texts(column)
        data, size = texts.data, len(texts.data)
        if not size:
            return np.zeros(0, np.uint32), np.zeros(len(texts.bounds), np.int64)
        cut = np.zeros(size + 1, dtype=bool)
        cut[: size - 1] = (data[:-1] == 0x20) & ~_MAYBE_SPACE[data[1:]]
        cut[texts.bounds[1:] - 1] = False  # what follows belongs to the next text
        if self._markers:
            begins = self._marker_places(data.tobytes(), texts.bounds)
            cut[begins - 1] = False  # white space before a marker stays whole, as at the end of a text
            cut[begins] = cut[begins + len(END_OF_TEXT_MARKER)] = True
        cut[texts.bounds] = True
        edges = np.flatnonzero(cut)
        starts, ends = edges[:-1], edges[1:]
        _, first, which = np.unique(range_hashes(data, starts, ends), return_index=True, return_inverse=True)
        ids, at = self._encode_pieces(data.tobytes(), starts[first], ends[first])
        lengths = np.diff(at)[which]
        ends_in_ids = np.cumsum(lengths)
        source = np.repeat(at[which] - ends_in_ids + lengths, lengths) + np.arange(ends_in_ids[-1])
        bounds = np.concatenate([[0], ends_in_ids])[np.searchsorted(starts, texts.bounds)]
        return ids[source], bounds

    @staticmethod
    def _marker_places(raw: bytes, bounds: np.ndarray) -> np.ndarray:
        """Where the end-of-text marker begins, leaving out those that two texts only make together."""
        begins = np.array([found.start() for found in re.finditer(re.escape(END_OF_TEXT_MARKER), raw)], dtype=np.int64)
        lasts = begins + len(END_OF_TEXT_MARKER) - 1
        return begins[np.searchsorted(bounds, begins, "right") == np.searchsorted(bounds, lasts, "right")]

    def _encode_alone(self, piece: bytes) -> list[int]:
        if self._markers and piece == END_OF_TEXT_MARKER:
            return [END_OF_TEXT]
        return self._encoding.encode_ordinary(piece.decode("utf-8"))

    def _encode_pieces(self, raw: bytes, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Encode pieces together and tell them apart again by their lengths in bytes."""
        after_space = np.frombuffer(raw, np.uint8)[starts] == 0x20
        wordy = ~_MAYBE_SPACE[np.frombuffer(raw + b" ", np.uint8)[starts + 1]]
        wordy &= ends - starts > 1  # a single space would join the piece before it
        joint = np.flatnonzero(after_space & wordy)
        alone = np.flatnonzero(~(after_space & wordy))
        text = b"".join([raw[a:b] for a, b in zip(starts[joint].tolist(), ends[joint].tolist(), strict=True)])
        ids = np.array(self._encoding.encode_ordinary(text.decode("utf-8")), dtype=np.uint32)
        id_ends = np.cumsum(self._length[ids])
        counts = np.zeros(len(starts), dtype=np.int64)
        joint_ends = np.searchsorted(id_ends, np.cumsum(ends[joint] - starts[joint])) + 1
        counts[joint] = np.diff(joint_ends, prepend=0)
        others = [self._encode_alone(raw[starts[i] : ends[i]]) for i in alone]
        counts[alone] = [len(found) for found in others]
        # Jointly encoded ids come first, so pieces are numbered in that order and then put back.
        order = np.concatenate([joint, alone])
        begins = np.zeros(len(starts) + 1, dtype=np.int64)
        begins[order] = np.cumsum(counts[order]) - counts[order]
        everything = np.concatenate([ids, *(np.array(found, dtype=np.uint32) for found in others)])
        return self._in_order(everything, begins[:-1], counts)

    @staticmethod
    def _in_order(ids: np.ndarray, begins: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        at = np.concatenate([[0], np.cumsum(counts)])
        return ids[np.repeat(begins - at[:-1], counts) + np.arange(at[-1])], at
