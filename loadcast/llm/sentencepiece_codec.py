"""SentencePiece encoding and decoding on the tokenizers library.

A model file is parsed and rebuilt as a tokenizer: its character map and white
space rules as normaliser, the metaspace marker, piece scores, and bytes for
characters without a piece.  Unigram models keep their scores; merge-based
models get the merges that their scores order.  Batches are encoded on several
threads, and repeated words are encoded once.

Null texts are empty; an empty text has no ids.  Repeated rows each get the same
ids.
"""

from __future__ import annotations

import os
import re
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from itertools import chain, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, functions as F
from pyspark.sql.functions import arrow_udf
from tokenizers import Regex, Tokenizer, decoders, models, normalizers, pre_tokenizers

MARK = "▁"
WORD = f"{MARK}*[^{MARK}]+|{MARK}+"
SPACES_ONLY = normalizers.Sequence([normalizers.Prepend(" "), normalizers.Replace(" ", MARK)])
BATCH_CHARS = 1 << 20


def build_tokenizer(path: str) -> Tokenizer:
    """Rebuild the SentencePiece model stored at ``path``."""
    from sentencepiece import sentencepiece_model_pb2 as proto

    spec = proto.ModelProto()
    with open(path, "rb") as file:
        spec.ParseFromString(file.read())
    pieces = [(p.piece, p.score) for p in spec.pieces]
    trainer, rules = spec.trainer_spec, spec.normalizer_spec
    if trainer.model_type == trainer.UNIGRAM:
        model = models.Unigram(pieces, trainer.unk_id, trainer.byte_fallback)
    elif trainer.model_type == trainer.BPE:
        model = models.BPE({p: i for i, (p, _) in enumerate(pieces)}, ordered_merges(spec), fuse_unk=True,
                           unk_token=pieces[trainer.unk_id][0], byte_fallback=trainer.byte_fallback)
    else:
        raise ValueError("only unigram and merge-based models hold pieces that can be rebuilt")

    tokenizer = Tokenizer(model)
    steps = [normalizers.Precompiled(rules.precompiled_charsmap)] if rules.precompiled_charsmap else []
    if rules.remove_extra_whitespaces:
        steps += [normalizers.Strip(), normalizers.Replace(Regex(" {2,}"), " ")]
    if rules.add_dummy_prefix:
        steps.append(normalizers.Prepend(" "))
    tokenizer.normalizer = normalizers.Sequence([*steps, normalizers.Replace(" ", MARK)])
    if not any(re.search(f"[^{MARK}]{MARK}", piece) for piece, _ in pieces):
        # No piece reaches over the end of a word, so words can be encoded alone.
        tokenizer.pre_tokenizer = pre_tokenizers.Split(Regex(WORD), "isolated")
    undo = [decoders.Replace(MARK, " "), decoders.ByteFallback(), decoders.Fuse()]
    tokenizer.decoder = decoders.Sequence(undo + [decoders.Strip(" ", 1, 0)] * rules.add_dummy_prefix)
    return tokenizer


def ordered_merges(spec) -> list[tuple[str, str]]:
    """Every way to join two pieces into a third, the best third piece first."""
    score = {p.piece: p.score for p in spec.pieces if p.type == p.NORMAL}
    merges = [(-value, cut, piece) for piece, value in score.items() for cut in range(1, len(piece))
              if piece[:cut] in score and piece[cut:] in score]
    return [(piece[:cut], piece[cut:]) for _, cut, piece in sorted(merges)]


def _batches(texts: Iterable[str]) -> Iterator[list[str]]:
    """Consecutive texts of about ``BATCH_CHARS`` characters together."""
    batch, size = [], 0
    for text in texts:
        batch.append(text)
        size += len(text)
        if size >= BATCH_CHARS:
            yield batch
            batch, size = [], 0
    if batch:
        yield batch


class WordEncoder:
    """Encodes texts and remembers the ids of words, or of whole texts where words cannot be encoded alone.

    All words are forgotten once there are more than ``most``, which bounds the memory.
    """

    def __init__(self, tokenizer: Tokenizer, most: int = 1 << 19):
        self.normalise, self.plain, self.most = tokenizer.normalizer.normalize_str, Tokenizer(tokenizer.model), most
        if repr(tokenizer.normalizer) == repr(SPACES_ONLY):  # the same, with far less memory for long texts
            self.normalise = lambda text: (" " + text).replace(" ", MARK) if text else ""
        self.cut = re.compile(WORD if tokenizer.pre_tokenizer else "(?s:.+)").findall
        self.forget()

    def forget(self) -> None:
        self.number: dict[str, int] = defaultdict()
        self.number.default_factory = self.number.__len__
        self.ids = pa.array([], pa.list_(pa.int32()))

    def __call__(self, texts: list[str]) -> pa.ListArray:
        if len(self.number) > self.most:
            self.forget()
        known, ends, numbers = len(self.number), [0], []
        for text in texts:
            numbers.append(np.fromiter(map(self.number.__getitem__, self.cut(self.normalise(text))), np.int32))
            ends.append(ends[-1] + len(numbers[-1]))
        new = iter(islice(self.number, known, None))
        while words := list(islice(new, 10_000)):
            encoded = self.plain.encode_batch_fast(words, add_special_tokens=False)
            self.ids = pa.concat_arrays([self.ids, pa.array([e.ids for e in encoded], pa.list_(pa.int32()))])
        joined = self.ids.take(pa.array(np.concatenate(numbers)))
        return pa.ListArray.from_arrays(joined.offsets.take(pa.array(ends)), joined.values)


class PieceDecoder:
    """Turns lists of ids into texts; bytes that are no UTF-8 become replacement characters."""

    def __init__(self, tokenizer: Tokenizer):
        pieces = [tokenizer.id_to_token(i) for i in range(tokenizer.get_vocab_size())]
        single = re.compile("<0x([0-9A-F]{2})>").fullmatch
        self.pieces = pa.array(
            [bytes.fromhex(m[1]) if (m := single(p)) else p.replace(MARK, " ").encode() for p in pieces], pa.binary())
        opening = [i for i, piece in enumerate(pieces) if re.match(f"{MARK}[^{MARK}]", piece)][:1]
        self.prefixed = not tokenizer.decode(opening, False).startswith(" ")  # the space that encoding put first

    def __call__(self, ids: pa.ListArray) -> Iterator[str]:
        ends = np.cumsum(pc.fill_null(pc.list_value_length(ids), 0).to_numpy())
        joined = self.pieces.take(ids.flatten())
        offsets = np.frombuffer(joined.buffers()[1], np.int32) if len(joined) else np.zeros(1, np.int32)
        data, begin = memoryview(joined.buffers()[2] or b""), 0
        for end in offsets[ends].tolist():
            text = str(data[begin:end], "utf-8", "replace")
            yield text[1:] if self.prefixed and text[:1] == " " else text
            begin = end


def _encoded(tokenizer: Tokenizer, threads: int, columns: Iterator[pa.Array], kind: pa.DataType,
             result: Callable[[list[str], pa.ListArray], pa.Array]) -> Iterator[pa.Array]:
    """``result(texts, ids)`` of every batch of texts, joined to one array of type ``kind`` for every column."""
    os.environ.setdefault("RAYON_NUM_THREADS", str(threads))
    encoder = WordEncoder(tokenizer)
    for column in columns:
        texts = (t.as_py() or "" for t in column)
        yield pa.concat_arrays([pa.array([], kind), *(result(batch, encoder(batch)) for batch in _batches(texts))])


def encode(tokenizer: Tokenizer, text: str = "text", threads: int = 2) -> Column:
    """Column of piece ids; every Python worker encodes on ``threads`` threads, each with its own memory."""
    @arrow_udf("array<int>")
    def run(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from _encoded(tokenizer, threads, columns, pa.list_(pa.int32()), lambda texts, ids: ids)

    return run(F.col(text))


def encode_and_verify(tokenizer: Tokenizer, text: str = "text", threads: int = 2) -> Column:
    """Column ``struct<ids, round_trip>``: piece ids, and whether they decode to the exact text."""
    @arrow_udf("struct<ids:array<int>,round_trip:boolean>")
    def run(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        decoder = PieceDecoder(tokenizer)
        kind = pa.struct([("ids", pa.list_(pa.int32())), ("round_trip", pa.bool_())])

        def verify(texts: list[str], ids: pa.ListArray) -> pa.StructArray:
            same = pa.array(map(str.__eq__, texts, decoder(ids)), pa.bool_())
            return pa.StructArray.from_arrays([ids, same], fields=list(kind))

        yield from _encoded(tokenizer, threads, columns, kind, verify)

    return run(F.col(text))


def decode(tokenizer: Tokenizer, ids: str = "ids") -> Column:
    """Column of the texts that piece ids stand for."""
    @arrow_udf("string")
    def run(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        decoder = PieceDecoder(tokenizer)
        for column in columns:
            yield pa.array(decoder(column), pa.string())

    return run(F.col(ids))
