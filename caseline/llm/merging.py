"""Apply byte-pair encoding (BPE) to pieces, always merging the leftmost lowest-rank pair first.

A piece of n bytes uses a segment tree over its positions. Leaf ``i`` holds ``rank * n + i`` for
the pair whose left token starts at byte ``i``, and each internal node holds the minimum of its
children, so the root identifies the next merge. The current tokens form a linked list, and a merge
updates three leaves: those of the two merged tokens and their predecessor. This takes O(n log n),
whereas rescanning would take O(n^2).
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Mapping
from itertools import pairwise

import numpy as np

from caseline.llm.arrays import lengths_to_offsets
from caseline.llm.vocabulary import TOKEN_ID_DTYPE

_NO_PAIR = 1 << 62
_NO_TOKEN = -1
_MAX_LOCK_STEP_WIDTH = 32


class BpeMerger:
    """Applies BPE merges for a vocabulary, which must have a rank for all 256 byte values."""

    def __init__(self, ranks: Mapping[bytes, int]) -> None:
        self._ranks = ranks
        self._byte_ids = np.array([ranks[bytes([byte])] for byte in range(256)])
        merge_rules = sorted(
            (ranks[token[:split_idx]] << 32 | ranks[token[split_idx:]], rank)
            for token, rank in ranks.items()
            for split_idx in range(1, len(token))
            if token[:split_idx] in ranks and token[split_idx:] in ranks
        )
        self._pairs, self._pair_ranks = np.array([*merge_rules, (_NO_PAIR, 0)]).T.copy()

    def merge_all(self, pieces: Iterable[bytes]) -> dict[bytes, bytes]:
        """Map each distinct piece to its packed token ids. In-vocabulary pieces skip merging."""
        packed = {b"": b""}
        pieces_by_width = defaultdict(list)
        for piece in set(pieces) - {b""}:
            if piece in self._ranks:
                packed[piece] = self._ranks[piece].to_bytes(
                    TOKEN_ID_DTYPE.itemsize, "little"
                )
            elif len(piece) > _MAX_LOCK_STEP_WIDTH:
                packed[piece] = np.array(
                    self.merge_alone(piece), TOKEN_ID_DTYPE
                ).tobytes()
            else:
                pieces_by_width[1 << (len(piece) - 1).bit_length()].append(piece)
        for width, batch in pieces_by_width.items():
            packed.update(zip(batch, self.merge_together(batch, width)))
        return packed

    def merge_alone(self, piece: bytes) -> list[int]:
        """Return the token ids of a single non-empty piece of any length."""
        n, ranks = len(piece), self._ranks
        next_pos = list(range(1, n + 2))
        prev_pos = list(range(-1, n))

        def get_pair_priority(start: int) -> int:
            end = next_pos[next_pos[start]]
            rank = ranks.get(piece[start:end]) if end <= n else None
            return _NO_PAIR if rank is None else rank * n + start

        def update_tree(start: int, value: int) -> None:
            node = n + start
            while node and tree[node] != value:
                tree[node], value = value, min(value, tree[node ^ 1])
                node >>= 1

        tree = [_NO_PAIR] * n + [get_pair_priority(start) for start in range(n)]
        for node in range(n - 1, 0, -1):
            tree[node] = min(tree[2 * node], tree[2 * node + 1])

        while tree[1] != _NO_PAIR:
            left = tree[1] % n
            right = next_pos[left]
            next_pos[left], prev_pos[next_pos[right]] = next_pos[right], left
            update_tree(right, _NO_PAIR)
            for start in (max(prev_pos[left], 0), left):
                update_tree(start, get_pair_priority(start))

        ids, start = [], 0
        while start < n:
            ids.append(ranks[piece[start : next_pos[start]]])
            start = next_pos[start]
        return ids

    def merge_together(self, pieces: list[bytes], width: int) -> list[bytes]:
        """Return packed token ids for a batch of short pieces, with one tree per matrix row.

        ``width`` is a power of two that no piece exceeds. Each step applies one merge to every
        unfinished row.
        """
        byte_mask = np.arange(width + 1) < np.array(list(map(len, pieces)))[:, None]
        ids = np.full(byte_mask.shape, _NO_TOKEN)
        ids[byte_mask] = self._byte_ids[np.frombuffer(b"".join(pieces), np.uint8)]
        next_pos = np.tile(np.arange(1, width + 2, dtype=np.int8), (len(pieces), 1))
        prev_pos = next_pos - 2

        def get_pair_priorities(rows: np.ndarray, starts: np.ndarray) -> np.ndarray:
            pairs = ids[rows, starts] << 32 | ids[rows, next_pos[rows, starts]]
            pair_indices = np.searchsorted(self._pairs, pairs)
            priorities = self._pair_ranks[pair_indices] * width + starts
            return np.where(self._pairs[pair_indices] == pairs, priorities, _NO_PAIR)

        def update_tree(
            rows: np.ndarray, starts: np.ndarray, values: np.ndarray | int
        ) -> None:
            nodes = width + starts
            row_offsets = rows * 2 * width
            flat_tree = tree.ravel()
            for level in range(width.bit_length()):
                indices = row_offsets + (nodes >> level)
                flat_tree[indices], values = values, np.minimum(
                    values, flat_tree[indices ^ 1]
                )

        tree = np.full((len(pieces), 2 * width), _NO_PAIR)
        rows, starts = np.nonzero(byte_mask[:, 1:])
        tree[rows, width + starts] = get_pair_priorities(rows, starts)
        for node in range(width - 1, 0, -1):
            tree[:, node] = np.minimum(tree[:, 2 * node], tree[:, 2 * node + 1])

        while len(rows := np.flatnonzero(tree[:, 1] != _NO_PAIR)):
            rank, left = np.divmod(tree[rows, 1], width)
            right = next_pos[rows, left]
            successor = next_pos[rows, right]
            ids[rows, left], ids[rows, right] = rank, _NO_TOKEN
            next_pos[rows, left], prev_pos[rows, successor] = successor, left
            update_tree(rows, right, _NO_PAIR)
            for starts in (np.maximum(prev_pos[rows, left], 0), left):
                update_tree(rows, starts, get_pair_priorities(rows, starts))

        token_mask = ids != _NO_TOKEN
        packed = ids[token_mask].astype(TOKEN_ID_DTYPE).tobytes()
        offsets = lengths_to_offsets(token_mask.sum(axis=1))
        return [
            packed[start:end]
            for start, end in pairwise((offsets * TOKEN_ID_DTYPE.itemsize).tolist())
        ]
