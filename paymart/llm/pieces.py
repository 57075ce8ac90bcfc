"""SentencePiece encoding and decoding of whole corpora, sharing work between words.

Pieces never reach over the start of a word, so each distinct word is encoded once.  New
words are sorted, which walks their trie depth first: a word continues from the forward
states of the prefix that it shares with the word before it.

For a byte-pair model the state of a prefix is its last piece.  A piece can follow another
exactly if the two stay apart when encoded together, and one piece alone fits each prefix,
so the forward pass gives the same ids as merging does.
"""

from __future__ import annotations

import re
import struct
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from ahocorasick import Automaton
from pyspark.sql import DataFrame

from paymart.llm.text import blocks

#: What a worker remembers of words, half of it words that the latest texts hold, and of
#: neighbouring pieces, where it starts afresh beyond this.
KEPT_BYTES = 96 << 20
KEPT_PAIRS = 500_000
#: What Python needs for a remembered word besides its text and ids.
ENTRY_BYTES = 200
MARK = "▁"


class _Model:
    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        ids = range(model.get_piece_size())
        self.bytes = {int(model.id_to_piece(i)[3:5], 16): i for i in ids if model.is_byte(i)}
        special = lambda i: model.is_byte(i) or model.is_control(i) or model.is_unknown(i)
        self.ids = {model.id_to_piece(i): i for i in ids if not special(i)}
        self.scores = {p: model.get_score(i) for p, i in self.ids.items()}
        self.inside = Automaton()
        for piece in self.ids:
            self.inside.add_word(piece, (piece, len(piece)))
        self.inside.make_automaton()
        self.unknown = model.unk_id()
        value = {i: bytes([b]) for b, i in self.bytes.items()} | {i: p.replace(MARK, " ").encode() for p, i in self.ids.items()}
        self.values = [value.get(i, b"") for i in ids]
        self.packed = {p: struct.pack("<i", i) for p, i in self.ids.items()}
        self.words: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}
        self.size = 0
        self.apart: dict[tuple[str, str], bool] = {}
        self.edges: dict[str, tuple[list[str], list[str]] | None] = {}

    def merged(self, text: str) -> tuple[list[str], list[str], list[str]]:
        """The pieces of a short text by merging the best-scored neighbours first, and what
        stood first and last in it on the way."""
        parts = list(text)
        first, last = parts[:1], parts[-1:]
        while True:
            best = max(((self.scores[a + b], -i) for i, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in self.scores), default=None)
            if best is None:
                return parts, first, last
            i = -best[1]
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
            if i == 0:
                first.append(parts[0])
            if i == len(parts) - 1:
                last.append(parts[-1])

    def ends(self, piece: str) -> tuple[list[str], list[str]] | None:
        """What stands first and last while a piece is merged; None if its own text gives other pieces."""
        if piece not in self.edges:
            parts, first, last = self.merged(piece)
            self.edges[piece] = (first, last) if len(parts) == 1 else None
        return self.edges[piece]

    def single(self, character: str) -> str:
        """A character that ends no longer piece, known to the model or not."""
        self.edges.setdefault(character, ([character], [character]))
        return character

    def follows(self, before: str, piece: str) -> bool:
        """Whether two pieces stay apart: at no time is merging across their border the best step."""
        if before[-2:] == MARK + MARK or piece[:2] == MARK + MARK:  # runs of marks share one score
            return self.merged(before + piece)[0] == [before, piece]
        left, right, scores = self.edges[before][1], self.edges[piece][0], self.scores
        i = j = 0
        while True:
            across = scores.get(left[i] + right[j])
            one = scores[left[i + 1]] if i + 1 < len(left) else None
            two = scores[right[j + 1]] if j + 1 < len(right) else None
            if across is not None and (one is None or across > one) and (two is None or across >= two):
                return False
            if one is not None and (two is None or one >= two):
                i += 1
            elif two is not None:
                j += 1
            else:
                return True

    def unlisted(self, character: str) -> bytes:
        """The ids of a character that is no piece: those of its bytes, if the model has them."""
        found = [self.bytes.get(b, self.unknown) for b in character.encode()] if self.bytes else [self.unknown]
        return struct.pack(f"<{len(found)}i", *found)

    def learn(self, words: list[str]) -> Iterator[bytes]:
        """The ids of words in sorted order."""
        last, previous = [""], ""  # the last piece of each prefix of the word before
        apart, edges, packed = self.apart, self.edges, self.packed
        for word in words:
            done = 0
            for a, b in zip(word, previous):
                if a != b:
                    break
                done += 1
            del last[done + 1:]
            for at, (piece, size) in self.inside.iter(word):  # by end, the longest first
                if at < done:
                    continue
                if at > done:
                    last += map(self.single, word[done:at])
                    done = at
                if size > at:
                    fits = edges[piece] if piece in edges else self.ends(piece)
                else:
                    pair = last[at + 1 - size], piece
                    fits = apart.get(pair)
                    if fits is None:
                        fits = apart[pair] = bool(self.ends(piece)) and self.follows(*pair)
                if fits:
                    last.append(piece)
                    done += 1
            if done < len(word):
                last += map(self.single, word[done:])
            previous, pieces, end = word, [], len(word)
            while end:
                piece = last[end]
                pieces.append(packed[piece] if piece in packed else self.unlisted(piece))
                end -= len(piece)
            pieces.reverse()
            yield b"".join(pieces)

    def encode(self, texts: list[str | None]) -> pa.Array:
        """The ids of each text."""
        if self.size > KEPT_BYTES // 2:
            self.older, self.words, self.size = self.words, {}, 0
        if len(self.apart) > KEPT_PAIRS:
            self.apart.clear()
        marked = [_marked(t) if t else [] for t in texts]
        new = {w for words in marked for w in words if w not in self.words}
        found = {w: self.older[w] for w in new if w in self.older}
        unknown = sorted(new - found.keys())
        found.update(zip(unknown, self.learn(unknown)))
        self.words.update(found)
        self.size += sum(map(len, found)) + sum(map(len, found.values())) + ENTRY_BYTES * len(found)
        ids = [b"".join(map(self.words.__getitem__, words)) for words in marked]
        offsets = np.cumsum([0, *(len(x) // 4 for x in ids)])
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.frombuffer(b"".join(ids), "<i4")))

    def decode(self, ids: pa.Array) -> pa.Array:
        """The text of each list of ids."""
        texts = (b"".join(map(self.values.__getitem__, x.values.to_numpy().tolist() if x.is_valid else ())).decode("utf-8", "replace") for x in ids)
        return pa.array([t[1:] if t[:1] == " " else t for t in texts], pa.string())


@lru_cache(maxsize=1)
def _model(path: str) -> _Model:
    return _Model(path)


def _marked(text: str) -> list[str]:
    """The words of a text with the marks that stand for spaces before them."""
    text = MARK + text.replace(" ", MARK)
    if "\0" in text or MARK + MARK in text:
        return re.findall(f"{MARK}+[^{MARK}]*", text)
    return text.replace(MARK, "\0" + MARK).split("\0")[1:]


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows of about BLOCK_BYTES of text at a time."""
    for batch in batches:
        for rows, _, _ in blocks(batch.column(1)):
            yield batch.slice(rows.start, rows.stop - rows.start)


def encode(docs: DataFrame, model: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The ids of every whole text, as (id_col, ids); null and empty texts have none.

    `model` is the path of a SentencePiece byte-pair model without normalisation rules,
    present on every executor.  Ids equal those of the sentencepiece library.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _parts(batches):
            yield pa.RecordBatch.from_arrays([batch.column(0), _model(model).encode(batch.column(1).to_pylist())], names=[id_col, "ids"])

    return docs.select(id_col, text_col).mapInArrow(run, f"`{id_col}` {dict(docs.dtypes)[id_col]}, ids array<int>")


def decode(encoded: DataFrame, model: str, id_col: str = "doc_id", ids_col: str = "ids") -> DataFrame:
    """The text of every list of ids, as (id_col, text); a null or empty list is an empty text.

    Control ids give nothing; bytes that are no valid UTF-8 become U+FFFD.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), _model(model).decode(batch.column(1))], names=[id_col, "text"])

    return encoded.select(id_col, ids_col).mapInArrow(run, f"`{id_col}` {dict(encoded.dtypes)[id_col]}, text string")


def encode_and_decode(docs: DataFrame, model: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The ids of every whole text and the text that they decode to, as (id_col, ids, text).

    Equal to `decode` after `encode`, with one Python process for each task instead of two.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = _model(model)
        for batch in _parts(batches):
            ids = own.encode(batch.column(1).to_pylist())
            yield pa.RecordBatch.from_arrays([batch.column(0), ids, own.decode(ids)], names=[id_col, "ids", "text"])

    return docs.select(id_col, text_col).mapInArrow(run, f"`{id_col}` {dict(docs.dtypes)[id_col]}, ids array<int>, text string")
