"""Encode texts with a SentencePiece BPE model in one pass per word, and decode ids.

The encoding of a word follows from the encodings of its prefixes: each prefix
has exactly one possible last piece. An automaton finds all pieces that end at a
position; the last one of the prefix is the piece whose left neighbour (the
stored last piece of the prefix before it) it can stand next to, that is, no
earlier merge would have joined the two across their border. Following the
stored pieces backwards gives the ids. Where no piece of the model joins letters with
digits or punctuation, words are cut there too, so that fewer different ones come up.

Covers models without text normalisation that put one space before a text, with
byte fallback and with merges that start at most at a space. NULL and empty texts
have the begin and end ids alone. Repeated rows are encoded on their own; an empty
table gives an empty result; only the id and text columns are read.
"""

from __future__ import annotations

import hashlib
import os
import re
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from churnlens.llm.tables import read_documents

SPACE = "▁"
_WORDS = re.compile(" ?[^ ]+| ")
_RUNS = re.compile(r" ?[^\W\d_¹²³]+| ?\d+| ?(?:[^\w ]|[_¹²³])+| ")
#: Words and piece pairs a Python worker remembers before it starts afresh: some 40 MB at most.
_REMEMBERED = 1 << 17
_NEVER = 1 << 30


class Vocabulary:
    """Pieces of a model with their merge order and the two parts each is merged from."""

    def __init__(self, model_file: str) -> None:
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        ids = range(model.get_piece_size())
        self.begin, self.end = model.bos_id(), model.eos_id()
        self.byte_ids = {int(model.id_to_piece(i)[3:5], 16): i for i in ids if model.is_byte(i)}
        plain = [i for i in ids if not (model.is_byte(i) or model.is_control(i)
                                        or model.is_unknown(i) or model.is_unused(i))]
        names = {i: model.id_to_piece(i) for i in plain}
        self.texts = [b""] * len(ids)
        for byte, i in self.byte_ids.items():
            self.texts[i] = bytes([byte])
        for i in plain:
            self.texts[i] = names[i].replace(SPACE, " ").encode()
        self.space = next(i for i in plain if names[i] == SPACE)
        self.space_runs = {len(names[i]): i for i in plain if not names[i].strip(SPACE)}
        words = {names[i]: i for i in plain if len(names[i]) == 1 or names[i].strip(SPACE)}
        order = {i: n for n, i in enumerate(sorted(words.values(), key=lambda i: -model.get_score(i)))}
        self.order = {i: order[i] if len(names[i]) > 1 else -1 for i in words.values()}
        self.parts: dict[int, tuple[int, int]] = {}
        self.pieces: dict[str, int] = {}
        for name, i in words.items():
            parts = self._merged(name, words) if len(name) > 1 else ()
            if len(name) == 1 or len(parts) == 2:
                self.pieces[name] = i
            if len(parts) == 2:
                self.parts[i] = parts
        self.names = {i: name for name, i in words.items()}
        self.lengths = {i: len(name) for i, name in self.names.items()}
        # Merges stay inside a run of letters, digits or other characters if every piece does.
        runs = all(_RUNS.fullmatch(name.replace(SPACE, " ")) for name in self.pieces)
        self.words = _RUNS if runs else _WORDS

    def _merged(self, name: str, words: dict[str, int]) -> tuple[int, ...]:
        """Parts left of ``name`` when only the merge into ``name`` itself remains."""
        parts = list(name)
        while len(parts) > 2:
            joins = [(self.order[words[a + b]], at) for at, (a, b) in enumerate(zip(parts, parts[1:]))
                     if a + b in words]
            if not joins:
                return ()
            at = min(joins)[1]
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return tuple(words[p] for p in parts) if all(p in words for p in parts) else ()


class Encoder:
    """Word-by-word encoder over one vocabulary; keeps what it has worked out."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        import ahocorasick

        self.v = vocabulary
        self.automaton = ahocorasick.Automaton()
        for name, i in vocabulary.pieces.items():
            self.automaton.add_word(name, (i, len(name)))
        self.automaton.make_automaton()
        self.neighbours: dict[int, bool] = {}
        self.words: dict[str, bytes] = {}
        self.older_words: dict[str, bytes] = {}

    def _side(self, piece: int, side: int) -> list[tuple[int, int]]:
        """Pieces that stand at one end of ``piece`` while it is merged, each with the merge that ends it."""
        found, until = [], _NEVER
        while True:
            found.append((piece, until))
            if piece not in self.v.parts:
                return found
            until, piece = self.v.order[piece], self.v.parts[piece][side]

    def _can_meet(self, left: int, right: int) -> bool:
        names, pieces, order = self.v.names, self.v.pieces, self.v.order
        rights = self._side(right, 0)
        for a, until_a in self._side(left, 1):
            for b, until_b in rights:
                joined = pieces.get(names[a] + names[b])
                # Equal merges go from left to right.
                if joined is not None and order[joined] < until_a and order[joined] <= until_b \
                        and order[a] < until_b and order[b] < until_a:
                    return False
        return True

    def encode_word(self, word: str) -> list[int]:
        """Ids of a word that has no space mark but at its start."""
        last: list[int | None] = [None] * (len(word) + 1)
        neighbours = self.neighbours
        for at, (piece, length) in self.automaton.iter(word):
            if last[at + 1] is not None:  # a prefix has only one last piece
                continue
            # Pieces come by their end, so the prefix before this one is settled;
            # without a last piece it ends in a character that has none.
            before = last[at + 1 - length]
            if before is not None:
                pair = before << 32 | piece
                fits = neighbours.get(pair)
                if fits is None:
                    if len(neighbours) >= _REMEMBERED:
                        neighbours.clear()
                    fits = neighbours[pair] = self._can_meet(before, piece)
                if not fits:
                    continue
            last[at + 1] = piece
        ids: list[int] = []
        at, lengths = len(word), self.v.lengths
        while at:
            piece = last[at]
            if piece is None:
                at -= 1
                ids.extend(self.v.byte_ids[b] for b in reversed(word[at].encode()))
            else:
                at -= lengths[piece]
                ids.append(piece)
        ids.reverse()
        return ids

    def _remember(self, word: str) -> bytes:
        """Ids of a word that hasn't come up lately."""
        ids = self.older_words.get(word) or array("I", self.encode_word(word.replace(" ", SPACE))).tobytes()
        if len(word) < 64:
            self.words[word] = ids
        return ids

    def encode(self, text: str) -> np.ndarray:
        """Ids of a whole text, with the begin and end ids."""
        if len(self.words) >= _REMEMBERED // 2:
            self.older_words, self.words = self.words, {}
        known = self.words
        spaced = f" {text}".replace(SPACE, " ") if text else ""
        ids = np.frombuffer(b"".join([known.get(word) or self._remember(word) for word in self.v.words.findall(spaced)]),
                            dtype="<u4")
        if "  " in spaced:
            ids = self._join_spaces(ids)
        return np.concatenate([[self.v.begin], ids, [self.v.end]]).astype("<u4")

    def _join_spaces(self, ids: np.ndarray) -> np.ndarray:
        """Lone spaces merge last of all and with equal rank, so always at the leftmost pair."""
        runs = self.v.space_runs
        out: list[int] = []
        merged: list[int] = []
        lone = 0
        for i in [*ids.tolist(), -1]:
            if i == self.v.space:
                lone += 1
                continue
            while lone:
                lone -= 1
                size = 1
                while True:
                    if merged and merged[-1] + size in runs:
                        size += merged.pop()
                    elif lone and size + 1 in runs:
                        lone -= 1
                        size += 1
                    else:
                        break
                merged.append(size)
            out.extend(runs[size] for size in merged)
            merged.clear()
            if i >= 0:
                out.append(i)
        return np.array(out, dtype="<u4")

    def decode(self, ids: np.ndarray) -> str:
        """The text of ids: begin and end ids say nothing, and the first space is the added one."""
        texts = self.v.texts
        return b"".join([texts[i] for i in ids.tolist()]).decode("utf-8", "replace").removeprefix(" ")


def encode_texts(docs: DataFrame, model_file: str, id_col: str = "doc_id", text_col: str = "text",
                 digests: bool = False) -> DataFrame:
    """Per document: id, ``ids`` (array of int) and ``decoded`` text; with ``digests``, SHA-256 of both and ``n_tokens``."""
    shared = docs.sparkSession.sparkContext.broadcast(Vocabulary(model_file))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(shared.value)
        for batch in batches:
            rows = []
            for text in batch.column(1):
                ids = encoder.encode(text.as_py() or "")
                decoded = encoder.decode(ids)
                rows.append((len(ids), hashlib.sha256(ids.tobytes()).hexdigest(),
                             hashlib.sha256(decoded.encode()).hexdigest()) if digests else (ids, decoded))
            columns = [pa.array(c, kind) for c, (_, kind) in zip(zip(*rows), outputs)] if rows else \
                [pa.array([], kind) for _, kind in outputs]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], ["id", *[n for n, _ in outputs]])

    outputs = [("n_tokens", pa.int64()), ("ids_sha256", pa.string()), ("decoded_sha256", pa.string())] \
        if digests else [("ids", pa.list_(pa.int32())), ("decoded", pa.string())]
    kinds = "n_tokens long, ids_sha256 string, decoded_sha256 string" if digests else "ids array<int>, decoded string"
    id_type = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(run, f"id {id_type}, {kinds}").withColumnRenamed("id", id_col)


def encoded_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode every document and decode it again: token count and digests of ids and text."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return encode_texts(read_documents(spark, data_dir, "doc_id", "text"),
                        os.path.join(folder, "piece_bpe_32k.model"), digests=True)
