"""Probabilities of words summed over all ways to cut them into vocabulary pieces.

The vocabulary comes from a SentencePiece model file.  A word is scored with its
leading space, which the vocabulary writes as a metaspace, so no piece spans two
words and a text's probability is the product over its words.  Bytes that are no
piece of their own fall back to the vocabulary's byte pieces, so that every
word has at least one segmentation.

All words of a batch are laid out in one byte stream.  Every substring that is a
piece becomes an edge of the lattice, and the forward recursion then runs in log
space over all words at once, one depth after the other.
"""

from __future__ import annotations

import os

import numpy as np

BASE = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
FILTER_BITS = 20
STREAM_BYTES = 1 << 20


def default_model() -> str:
    """The piece vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def _powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def _mixed(sums: np.ndarray) -> np.ndarray:
    return (sums ^ (sums >> np.uint64(32))) * BASE


class PieceLattice:
    """Piece vocabulary with the prior log weight of every piece."""

    def __init__(self, pieces: list[bytes], weights: np.ndarray):
        self.longest = max(map(len, pieces))
        self.up, self.down = _powers(BASE, STREAM_BYTES + 1), _powers(INVERSE, STREAM_BYTES + 1)
        sums = [self._sums(np.frombuffer(p, np.uint8))[1:] for p in pieces]
        hashes = _mixed(np.array([s[-1] for s in sums]))
        order = np.argsort(hashes)
        self.hashes, self.pieces = hashes[order], order
        # Substrings that begin no piece need not be made longer; hashed prefixes find nearly all of them.
        self.begins = np.zeros(1 << FILTER_BITS, bool)
        self.begins[_mixed(np.concatenate(sums)) >> np.uint64(64 - FILTER_BITS)] = True
        self.prior = weights - np.logaddexp.reduce(weights)

    @classmethod
    def from_model(cls, path: str) -> PieceLattice:
        """Read the pieces and scores of a SentencePiece model.

        Unigram models store log probabilities.  Merge-based models store minus
        the rank, which Zipf's law turns into a weight.
        """
        from sentencepiece import sentencepiece_model_pb2 as proto

        model = proto.ModelProto()
        with open(path, "rb") as file:
            model.ParseFromString(file.read())
        kinds = proto.ModelProto.SentencePiece
        found: dict[bytes, float] = {}
        for rank, piece in enumerate(model.pieces):
            score = piece.score if model.trainer_spec.model_type == proto.TrainerSpec.UNIGRAM else -np.log(rank + 1.0)
            if piece.type in (kinds.NORMAL, kinds.USER_DEFINED):
                found[piece.piece.replace("▁", " ").encode()] = score
        lowest = min(found.values())
        for byte in range(256):
            found.setdefault(bytes([byte]), lowest)
        return cls(list(found), np.array(list(found.values())))

    def _sums(self, stream: np.ndarray) -> np.ndarray:
        terms = (stream.astype(np.uint64) + np.uint64(1)) * self._power(self.up, BASE, len(stream))
        return np.concatenate([np.zeros(1, np.uint64), np.cumsum(terms, dtype=np.uint64)])

    @staticmethod
    def _power(table: np.ndarray, base: np.uint64, n: int) -> np.ndarray:
        return table[:n] if n <= len(table) else _powers(base, n)

    def _edges(self, words: list[bytes]):
        """Edges ``(start, end, piece)`` ordered by depth and end node, with the words' first and last nodes."""
        sizes = np.array([len(w) + 1 for w in words])
        stream = np.frombuffer(b" " + b" ".join(words), np.uint8)
        ends = np.cumsum(sizes)
        word = np.repeat(np.arange(len(words)), sizes)
        left = np.repeat(ends, sizes) - np.arange(len(stream))
        depth = np.repeat(sizes, sizes) - left
        sums, down = self._sums(stream), self._power(self.down, INVERSE, len(stream))
        inside, found = np.arange(len(stream)), []
        for length in range(1, self.longest + 1):
            inside = inside[left[inside] >= length]
            if not len(inside):
                break
            hashed = _mixed((sums[inside + length] - sums[inside]) * down[inside])
            begins = self.begins[hashed >> np.uint64(64 - FILTER_BITS)]
            inside, hashed = inside[begins], hashed[begins]
            place = np.minimum(np.searchsorted(self.hashes, hashed), len(self.hashes) - 1)
            hit = self.hashes[place] == hashed
            at = inside[hit]
            found.append((at + word[at], np.full(len(at), length), self.pieces[place[hit]], depth[at] + length))
        start, length, piece, depth = (np.concatenate(x) for x in zip(*found))
        end = start + length
        order = np.lexsort((end, depth))
        first = ends - sizes + np.arange(len(words))
        return start[order], end[order], piece[order], depth[order], first, first + sizes

    @staticmethod
    def _levels(end: np.ndarray, depth: np.ndarray):
        """Per depth: its slice of edges, and where each end node's edges begin in it."""
        cuts = np.flatnonzero(np.diff(depth)) + 1
        for a, b in zip(np.concatenate([[0], cuts]), np.concatenate([cuts, [len(depth)]])):
            yield a, b, np.concatenate([[0], np.flatnonzero(np.diff(end[a:b])) + 1])

    def _forward(self, edges, weights: np.ndarray) -> np.ndarray:
        start, end, piece, depth, first, last = edges
        nodes = np.full((last[-1] + 1, weights.shape[1]), -np.inf)
        nodes[first] = 0.0
        for a, b, groups in self._levels(end, depth):
            terms = nodes[start[a:b]] + weights[piece[a:b]]
            top = np.maximum.reduceat(terms, groups, axis=0)
            sizes = np.diff(np.append(groups, b - a))
            total = np.add.reduceat(np.exp(terms - np.repeat(top, sizes, axis=0)), groups, axis=0)
            nodes[end[a:b][groups]] = top + np.log(total)
        return nodes

    def log_probabilities(self, words: list[bytes], weights: np.ndarray) -> np.ndarray:
        """Natural log probability of each word under each column of piece weights."""
        out = [np.empty((0, weights.shape[1]))]
        for part in _parts(words):
            edges = self._edges(part)
            out.append(self._forward(edges, weights)[edges[5]])
        return np.concatenate(out)

    def expected_counts(self, words: list[bytes], counts: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Expected uses of each piece when word ``i`` occurs ``counts[i]`` times, per column of weights."""
        used, done = np.zeros_like(weights), 0
        for part in _parts(words):
            edges = self._edges(part)
            start, end, piece, depth, _, last = edges
            nodes = self._forward(edges, weights)
            flow = np.zeros_like(nodes)
            flow[last] = counts[done:done + len(part)]
            done += len(part)
            for a, b, _ in reversed(list(self._levels(end, depth))):
                share = flow[end[a:b]] * np.exp(nodes[start[a:b]] + weights[piece[a:b]] - nodes[end[a:b]])
                np.add.at(flow, start[a:b], share)
                np.add.at(used, piece[a:b], share)
        return used


def _parts(words: list[bytes]):
    """Cut a list of words into parts of about ``STREAM_BYTES`` bytes."""
    part, size = [], 0
    for word in words:
        part.append(word)
        size += len(word) + 1
        if size >= STREAM_BYTES // 2:
            yield part
            part, size = [], 0
    if part:
        yield part


def normalised(counts: np.ndarray, smoothing: float = 0.01) -> np.ndarray:
    """Log piece weights per column from expected counts."""
    return np.log(counts + smoothing) - np.log((counts + smoothing).sum(axis=0))
