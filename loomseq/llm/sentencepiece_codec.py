"""SentencePiece encoding and decoding of merge-type (BPE) vocabularies.

Encoding keeps, for every prefix of a word, the last token of the prefix's own
encoding.  That token is unique: among the pieces that end there (found by an
automaton), it is the one that is compatible with the last token of the
shorter prefix before it.  Two tokens are compatible if encoding their joined
text gives them back.  The ids are then recovered from the end to the start.

Texts are cut where no piece could join the two sides: before spaces, around
line ends, and before a sign that follows a letter or digit.  Encodings of these parts, and the
table of prefixes, are kept up to a limit, as words and their beginnings repeat.

Defined results: a null text encodes like an empty one, to the end id alone
where one is asked for; rows are independent of each other.
"""

from __future__ import annotations

import codecs
import re
from array import array
from functools import lru_cache
from itertools import groupby

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

SPACE = "▁"
SIGNS = r"!-/:-@\[-`{-~\u00a1-\u00bf\u2010-\u2060"
#: Spaces, signs and other characters, in this order; a line end stands alone.
PARTS = re.compile(rf"\n|{SPACE}*[{SIGNS}]*[^{SPACE}\n{SIGNS}]*")
#: Entries that each table of a task keeps at a time, and the longest part kept.
KEPT, KEPT_LENGTH = 250_000, 40

codecs.register_error("each_byte", lambda e: ("�" * (e.end - e.start), e.end))


class Kept(dict):
    """What ``make(key)`` gives, kept for the next time unless the key is long."""

    def __init__(self, make):
        self.make = make

    def __missing__(self, key: str) -> bytes:
        found = self.make(key)
        if len(key) <= KEPT_LENGTH:
            if len(self) >= KEPT:
                self.clear()
            self[key] = found
        return found


class Codec:
    """Encoder and decoder of one model."""

    def __init__(self, model: bytes):
        import sentencepiece

        sp = sentencepiece.SentencePieceProcessor(model_proto=model)
        if sp.normalize("  AÄＡ  ") != SPACE * 3 + "AÄＡ" + SPACE * 2:
            raise ValueError("the model normalises text; only models that keep it as it is are supported")
        every = range(sp.get_piece_size())
        self.end = sp.eos_id()
        self.bytes = {int(sp.id_to_piece(i)[1:-1], 16): i for i in every if sp.is_byte(i)}
        text = {i: sp.id_to_piece(i) for i in every if not (sp.is_byte(i) or sp.is_control(i) or sp.is_unknown(i))}
        joined = {p[i:i + 2] for p in text.values() for i in range(len(p) - 1)}
        if len(self.bytes) != 256 or any(re.match(rf"\n|.\n|[^{SPACE}]{SPACE}|[^{SPACE}{SIGNS}][{SIGNS}]", two) for two in joined):
            raise ValueError("the model has no byte pieces, or pieces that cross spaces, line ends or the end of a word")
        self.pieces = {p: i for i, p in text.items()}
        self.rank = {p: -sp.get_score(i) for p, i in self.pieces.items()}
        # What each id decodes to; control ids to nothing, as in the library.
        self.surface = [text[i].replace(SPACE, " ").encode() if i in text else b"" for i in every]
        for byte, i in self.bytes.items():
            self.surface[i] = bytes([byte])
        self.surface[sp.unk_id()] = sp.decode([sp.unk_id()]).encode()
        self.spaced = {i for i, p in text.items() if p.startswith(SPACE)}
        self.control = {i for i in every if sp.is_control(i)}
        self.fits: dict[tuple[str, str], bool] = {}
        self.last: dict[str, str] = {}
        self.words, self.parts = Kept(self.word_ids), Kept(self.part_ids)
        #: Reads pieces from their end to their start.
        self.automaton = ahocorasick.Automaton()
        whole = {p for p in self.pieces if self.merge(p) == [p]}
        for p in whole:
            self.automaton.add_word(p[::-1], p)
        self.longest = max(map(len, whole))
        #: For every piece, itself and the shorter pieces that it ends with, longest first.
        self.ends = {p: tuple(q for k in range(len(p)) if (q := p[k:]) in whole) for p in whole}

    def merge(self, text: str) -> list[str]:
        """Encoding by its definition: join the best-ranked neighbours, leftmost first."""
        parts, rank = list(text), self.rank
        while len(parts) > 1:
            best, at = min((rank.get(parts[i] + parts[i + 1], np.inf), i) for i in range(len(parts) - 1))
            if best == np.inf:
                break
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def compatible(self, left: str, right: str) -> bool:
        ok = self.fits.get((left, right))
        if ok is None:
            if len(self.fits) >= KEPT:
                self.fits.clear()
            ok = self.fits[left, right] = self.merge(left + right) == [left, right]
        return ok

    def ending(self, text: str) -> tuple[str, ...]:
        """The pieces that ``text`` ends with, longest first."""
        tail = text[:-self.longest - 1:-1]
        for n in range(self.automaton.longest_prefix(tail), 0, -1):
            if found := self.ends.get(text[-n:]):
                return found
        return ()

    def last_token(self, prefix: str) -> str:
        """The last token of ``prefix``, from the table or by way of shorter prefixes."""
        found = self.last.get(prefix)
        if found is None:
            found = prefix[-1]  # unless a piece fits, a character outside the vocabulary
            for piece in self.ending(prefix):
                shorter = prefix[:-len(piece)]
                if not shorter or self.compatible(self.last_token(shorter), piece):
                    found = piece
                    break
            self.last[prefix] = found
        return found

    def part_ids(self, part: str) -> bytes:
        """The ids of a part of a text, as 32-bit numbers."""
        if len(self.last) >= KEPT:
            self.last.clear()
        table = self.long_part(part) if len(part) > KEPT_LENGTH else None
        ids, end = [], len(part)
        while end:
            token = table[end] if table else self.last_token(part[:end])
            if token in self.pieces:
                ids.append(self.pieces[token])
            else:
                ids.extend(self.bytes[b] for b in reversed(token.encode()))
            end -= len(token)
        ids.reverse()
        return array("i", ids).tobytes()

    def long_part(self, part: str) -> list[str]:
        """The table of prefixes of a long part, by length, which is not kept."""
        last = [""]
        for end in range(1, len(part) + 1):
            fitting = (p for p in self.ending(part[max(0, end - self.longest):end])
                       if end == len(p) or self.compatible(last[end - len(p)], p))
            last.append(next(fitting, part[end - 1]))
        return last

    def word_ids(self, word: str) -> bytes:
        """The ids of a word that follows a space, or starts the text."""
        return b"".join(map(self.parts.__getitem__, PARTS.findall(SPACE + word)))

    def encode(self, text: str | None, end: bool = True) -> bytes:
        """Ids of ``text`` as 32-bit numbers."""
        ids = [array("i", [self.end]).tobytes()] if end else []
        if not text:
            return b"".join(ids)
        if text[0] == " " or "  " in text or text[-1] == " " or SPACE in text:
            parts = PARTS.findall(SPACE + text.replace(" ", SPACE))
            return b"".join([*map(self.parts.__getitem__, parts), *ids])
        return b"".join([*map(self.words.__getitem__, text.split(" ")), *ids])

    def decode(self, ids: list[int]) -> str:
        """Text of ``ids``; the space that encoding puts first is removed again."""
        if ids and ids[-1] in self.control:
            ids = ids[:-1]
        surface = self.surface
        if self.control.isdisjoint(ids):
            text = b"".join([surface[i] for i in ids]).decode("utf-8", "each_byte")
        else:  # bytes on both sides of a control id don't form a character
            runs = groupby(ids, self.control.__contains__)
            text = "".join(b"".join([surface[i] for i in run]).decode("utf-8", "each_byte") for control, run in runs if not control)
        first = next((i for i in ids if surface[i]), None)
        return text[1:] if first in self.spaced else text


@lru_cache(1)
def codec_of(model: bytes) -> Codec:
    """One codec for all tasks of a Python worker."""
    return Codec(model)


def codec_functions(spark: SparkSession, model_path: str, end: bool = True):
    """Column functions (text) -> ids and (ids) -> text for the model file at ``model_path``."""
    with open(model_path, "rb") as f:
        sent = spark.sparkContext.broadcast(f.read())
    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        codec = codec_of(sent.value)
        found = [codec.encode(t.as_py(), end) for t in texts]
        offsets = np.cumsum([0, *map(len, found)], dtype=np.int64) // 4
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.frombuffer(b"".join(found), np.int32)))

    @F.arrow_udf("string")
    def decode(ids: pa.Array) -> pa.Array:
        codec = codec_of(sent.value)
        return pa.array([codec.decode(x.values.to_numpy().tolist() if x.is_valid else []) for x in ids], pa.string())

    return encode, decode
