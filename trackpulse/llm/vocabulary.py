"""Array-backed byte-level BPE vocabulary, loaded from a published tokenizer file."""

from __future__ import annotations

import base64
import json
from collections.abc import Mapping
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa

# Bytes that map to their own code point in tokenizer JSON. The rest map to code points 256 and up.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]


@dataclass(frozen=True)
class MergeCandidates:
    """Index from each token to the ``ids`` it can merge with on one side, and the merge ``ranks``."""

    bounds: np.ndarray
    ids: np.ndarray
    ranks: np.ndarray

    @classmethod
    def of(
        cls, tokens: np.ndarray, ids: np.ndarray, ranks: np.ndarray, vocab_size: int
    ) -> MergeCandidates:
        """Build the index by grouping merges on ``tokens``, one side of each merge pair."""
        order = np.argsort(tokens)
        return cls(
            np.searchsorted(tokens[order], np.arange(vocab_size + 1)),
            ids[order],
            ranks[order],
        )

    def ranks_with(
        self, token: int, neighbours: np.ndarray, rank_buffer: np.ndarray
    ) -> np.ndarray:
        """Return the merge rank of ``token`` with each neighbour.

        ``rank_buffer`` must hold the "no merge" sentinel for every id, and is reset after use.
        """
        token_slice = slice(self.bounds[token], self.bounds[token + 1])
        rank_buffer[self.ids[token_slice]] = self.ranks[token_slice]
        ranks = rank_buffer.take(neighbours)
        rank_buffer[self.ids[token_slice]] = rank_buffer[-1]
        return ranks


@dataclass(frozen=True)
class Vocabulary:
    """BPE tokens indexed by id.

    Adjacent tokens merge if their concatenation is a token, whose id is the merge rank.
    """

    tokens: pa.Array
    byte_ids: np.ndarray
    byte_pair_ranks: np.ndarray
    before: MergeCandidates
    after: MergeCandidates

    @classmethod
    def of(cls, ranks: Mapping[bytes, int]) -> Vocabulary:
        """Build a vocabulary from a token-to-id mapping, which must cover all 256 single bytes."""
        single_bytes = [bytes([byte]) for byte in range(256)]
        if not ranks.keys() >= set(single_bytes):
            raise ValueError("A byte-level vocabulary needs a token for every byte.")
        id_to_token = {rank: token for token, rank in ranks.items()}
        vocab_size = max(id_to_token) + 1
        dtype = np.min_scalar_type(vocab_size)
        merges = [
            (ranks[token[:split]], ranks[token[split:]], rank)
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        ]
        left_ids, right_ids, merged_ids = np.array(merges, dtype).reshape(-1, 3).T
        return cls(
            pa.array(map(id_to_token.get, range(vocab_size)), pa.large_binary()),
            np.array([ranks[byte] for byte in single_bytes], dtype),
            np.array(
                [
                    [ranks.get(a + b, vocab_size) for b in single_bytes]
                    for a in single_bytes
                ],
                dtype,
            ),
            MergeCandidates.of(right_ids, left_ids, merged_ids, vocab_size),
            MergeCandidates.of(left_ids, right_ids, merged_ids, vocab_size),
        )

    @classmethod
    def from_ranks_file(cls, path: str) -> Vocabulary:
        """Load a ``.tiktoken`` file, which has a Base64 token and its rank on each line."""
        lines = filter(None, map(bytes.split, Path(path).read_bytes().splitlines()))
        return cls.of({base64.b64decode(token): int(rank) for token, rank in lines})

    @classmethod
    def from_tokenizer_file(cls, path: str) -> Vocabulary:
        """Read the JSON of a plain byte-level BPE whose ids follow its merges.

        Special tokens are left out, so their strings are encoded like any other text.
        """
        tokenizer = json.loads(Path(path).read_bytes())
        model = tokenizer["model"]
        pre_tokenizer = tokenizer["pre_tokenizer"] or {}
        required_config = {
            "type": "ByteLevel",
            "add_prefix_space": False,
            "use_regex": True,
        }
        if (
            tokenizer["normalizer"]
            or not required_config.items() <= pre_tokenizer.items()
        ):
            raise ValueError(f"{path} is not a plain byte-level BPE.")
        merged_ids = [
            model["vocab"]["".join(pair).replace(" ", "")] for pair in model["merges"]
        ]
        if merged_ids != sorted(merged_ids):
            raise ValueError(f"The ids of {path} do not follow its merges.")
        non_printable_bytes = sorted(set(range(256)) - set(_PRINTABLE_BYTES))
        char_to_byte = {chr(byte): byte for byte in _PRINTABLE_BYTES}
        char_to_byte |= {
            chr(256 + i): byte for i, byte in enumerate(non_printable_bytes)
        }
        special_tokens = {token["content"] for token in tokenizer["added_tokens"]}
        regular_tokens = model["vocab"].keys() - special_tokens
        return cls.of(
            {
                bytes(map(char_to_byte.get, token)): model["vocab"][token]
                for token in regular_tokens
            }
        )

    @property
    def size(self) -> int:
        """The maximum token id plus one. Also used as the "no merge" sentinel rank."""
        return len(self.tokens)
