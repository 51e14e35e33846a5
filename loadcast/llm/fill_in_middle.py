"""Fill-in-the-middle transformation: move a stretch out of a text so that a model learns to fill gaps.

A text is cut between units: runs of ASCII letters, and any other single
character.  To find a cut by its number of units without a list of all units, the
text is divided into blocks of fixed size.  A Fenwick tree holds the units and
characters of the blocks.  Going down the tree by halving steps finds the block that
holds the cut and the characters before it, and only this block is searched.

Null texts are empty.  Very long texts only add blocks: no list grows with the
number of units.  Empty texts, and texts that contain a marker, stay as they are, so
every result can be turned back into its text.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, functions as F
from pyspark.sql.functions import arrow_udf

from loadcast.llm.common import texts

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
BLOCK = 4096


class UnitIndex:
    """Finds the character at which a unit of one UTF-8 text starts."""

    def __init__(self, text: bytes, block: int = BLOCK):
        self.text, self.block = text, block
        self.blocks = -(-len(text) // block)
        self.units, self.characters = [0] * (self.blocks + 1), [0] * (self.blocks + 1)
        self.n_units = self.n_characters = 0
        for at in range(1, self.blocks + 1):
            first, unit = self._starts(at - 1)
            units, characters = int(np.count_nonzero(unit)), int(np.count_nonzero(first))
            self.n_units += units
            self.n_characters += characters
            self.units[at] += units
            self.characters[at] += characters
            parent = at + (at & -at)
            if parent <= self.blocks:
                self.units[parent] += self.units[at]
                self.characters[parent] += self.characters[at]

    def _starts(self, block: int) -> tuple[np.ndarray, np.ndarray]:
        """For each byte of a block, whether a character starts there, and whether a unit does."""
        start = block * self.block
        before = min(start, 1)
        codes = np.frombuffer(self.text[start - before:start + self.block], np.uint8)
        letter = (codes | 32) - np.uint8(97) < 26
        first = codes & 0xC0 != 0x80
        inner = np.zeros(len(codes), bool)
        inner[1:] = letter[1:] & letter[:-1]
        return first[before:], (first & ~inner)[before:]

    def character(self, unit: int) -> int:
        """Number of characters before the given unit, or in the whole text if there are no more units."""
        if unit >= self.n_units:
            return self.n_characters
        at, characters, step = 0, 0, 1 << self.blocks.bit_length()
        while step:
            if at + step <= self.blocks and self.units[at + step] <= unit:
                at += step
                unit -= self.units[at]
                characters += self.characters[at]
            step >>= 1
        first, starts = self._starts(at)
        return characters + int(np.count_nonzero(first[:np.flatnonzero(starts)[unit]]))


def cuts(text: pa.Array, one: pa.Array, other: pa.Array) -> pa.Array:
    """Units of a text, and the characters before its two cuts, each drawn from all places between units."""
    rows = []
    for content, *draws in zip(texts(text), one.to_pylist(), other.to_pylist()):
        index = UnitIndex(content)
        low, high = sorted(draw % (index.n_units + 1) for draw in draws)
        rows.append((index.n_units, index.character(low), index.character(high)))
    columns = zip(*rows) if rows else [()] * 3
    return pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["n", "low", "high"])


def draws(seed: Column) -> list[Column]:
    """Four whole numbers of 32 bits that depend only on the text ``seed``."""
    digest = F.sha2(F.coalesce(seed, F.lit("")), 256)
    return [F.conv(F.substring(digest, 1 + 8 * i, 8), 16, 10).cast("long") for i in range(4)]


def fill_in_middle(text: Column, seed: Column, plain_percent: int = 10, suffix_first_percent: int = 20) -> Column:
    """Struct of ``n`` (units), ``form``, ``prefix_chars``, ``middle_chars`` and ``output``.

    The form is ``psm`` (prefix, suffix, middle), ``spm`` (suffix first) or ``plain``
    (unchanged, with null lengths).  ``suffix_first_percent`` is the share of ``spm``
    among the changed texts.
    """
    text = F.coalesce(text, F.lit(""))
    one, other, change, turn = draws(seed)
    marked = F.contains(text, F.lit(PREFIX)) | F.contains(text, F.lit(SUFFIX)) | F.contains(text, F.lit(MIDDLE))
    form = (F.when((text == "") | marked | (change % 100 >= 100 - plain_percent), "plain")
            .when(turn % 100 < suffix_first_percent, "spm").otherwise("psm"))

    def built(place: Column, form: Column) -> Column:
        low, high = place["low"].cast("int"), place["high"].cast("int")
        prefix, middle = F.substring(text, F.lit(1), low), F.substring(text, low + 1, high - low)
        suffix = F.substring(text, high + 1, F.length(text))
        output = (F.when(form == "plain", text)
                  .when(form == "spm", F.concat(F.lit(SUFFIX), suffix, F.lit(PREFIX), prefix, F.lit(MIDDLE), middle))
                  .otherwise(F.concat(F.lit(PREFIX), prefix, F.lit(SUFFIX), suffix, F.lit(MIDDLE), middle)))
        changed = form != "plain"
        return F.struct(place["n"].alias("n"), form.alias("form"), F.when(changed, place["low"]).alias("prefix_chars"),
                        F.when(changed, place["high"] - place["low"]).alias("middle_chars"), output.alias("output"))

    return built(arrow_udf(cuts, "struct<n:bigint,low:bigint,high:bigint>")(text, one, other), form)


def restore(output: Column, form: Column) -> Column:
    """The text that ``output`` was made from."""
    parts = F.split(output, "<[PSM]>", -1)
    return (F.when(form == "plain", output).when(form == "spm", F.concat(parts[2], parts[3], parts[1]))
            .otherwise(F.concat(parts[1], parts[3], parts[2])))
