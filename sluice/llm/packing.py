"""Packing tokenized documents into sequences of a fixed length by minimum bin slack.

Texts are tokenized where they lie. Only the number of pieces of each length goes
to the driver, at most one number per token of the sequence length. There, each
sequence takes the longest piece that is left and the combination of the other
lengths that fills it best, found by a subset-sum over bit sets. A combination is
reused while its lengths last, so planning costs the same for any number of
documents. The plan then tells each piece its sequence from its number among the
pieces of its length."""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.llm.common import numbered

END = 0
PIECES = "doc_id long, piece int, start long, length long, ids binary"
CACHED_WORDS = 150_000
CACHED_PARTS = 600_000
ACCENTED = "ßàáâãäåæçèéêëìíîïðñòóôõöøùúûüýþÿ"
# Precomposed Latin letters, then punctuation without the apostrophe: the tokenizer always parts the two.
PLAIN = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([!-&(-/:-@\[-`{-~]*)")


class WordEncoder:
    """Token ids of a text, by way of a table of words already seen.

    The tokenizer never joins what white space parts, so a text's ids are its words'
    ids in a row. Ids are little-endian unsigned 32-bit numbers."""

    def __init__(self, tokenizer_file: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.codes = [i.to_bytes(4, "little") for i in range(self.tokenizer.get_vocab_size())]
        # How the model sees accented letters: each as its bytes, which have letters of their own.
        self.accented = {ord(c): self.tokenizer.pre_tokenizer.pre_tokenize_str(c)[0][0] for c in ACCENTED}
        self.words: dict[bytes, bytes] = {}
        self.parts: dict[str, bytes] = {}

    def whole(self, text: str) -> bytes:
        return b"".join([self.codes[i] for i in self.tokenizer.encode(text, add_special_tokens=False).ids])

    def part(self, part: str) -> bytes:
        """Ids of lower-case plain letters, or of punctuation."""
        ids = self.parts.get(part)
        if ids is None:
            ids = b"".join([self.codes[t.id] for t in self.tokenizer.model.tokenize(part.translate(self.accented))])
            self.parts[part] = ids
        return ids

    def word(self, word: bytes) -> bytes:
        text = word.decode()
        plain = PLAIN.fullmatch(text)
        ids = self.part(plain[1].lower()) + (self.part(plain[2]) if plain[2] else b"") if plain else self.whole(text)
        self.words[word] = ids
        return ids

    def __call__(self, text: str) -> bytes:
        # Frequent words come early, so the first ones seen stay.
        if len(self.words) > CACHED_WORDS:
            self.words = dict(islice(self.words.items(), CACHED_WORDS // 3))
        if len(self.parts) > CACHED_PARTS:
            self.parts = dict(islice(self.parts.items(), CACHED_PARTS // 3))
        known = self.words.get
        return b"".join([known(w) or self.word(w) for w in text.encode().split()])


def token_pieces(docs: DataFrame, tokenizer_file: str, capacity: int) -> DataFrame:
    """``doc_id, piece, start, length, ids`` of each document: its token ids and an end
    token, cut into pieces of ``capacity`` where there are more. A null text has the
    end token only."""
    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = WordEncoder(tokenizer_file)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                ids = encoder(text or "") + END.to_bytes(4, "little")
                for k, at in enumerate(range(0, len(ids), 4 * capacity)):
                    piece = ids[at:at + 4 * capacity]
                    rows.append((doc_id, k, at // 4, len(piece) // 4, piece))
            out = pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids"])
            yield out.astype({"doc_id": "Int64"})

    return docs.select("doc_id", "text").mapInPandas(encode, PIECES)


def fullest(counts: dict[int, int], room: int) -> dict[int, int]:
    """Lengths, each at most as often as ``counts`` has it, whose sum comes closest to
    ``room`` from below. Bit s of ``sums`` tells whether s can be reached."""
    sums, limit, steps = 1, (1 << room + 1) - 1, []
    for length in sorted((n for n, c in counts.items() if c and n <= room), reverse=True):
        before = sums
        for _ in range(min(counts[length], room // length)):
            more = (sums | sums << length) & limit
            if more == sums:
                break
            sums = more
        steps.append((length, before))
        if sums >> room & 1:
            break
    total, chosen = sums.bit_length() - 1, {}
    for length, before in reversed(steps):
        while not before >> total & 1:
            chosen[length] = chosen.get(length, 0) + 1
            total -= length
    return chosen


def plan_sequences(counts: dict[int, int], capacity: int) -> pd.DataFrame:
    """Which pieces go where: for the pieces of ``length`` from number ``start`` on, each
    of the ``times`` next sequences from ``sequence`` takes ``each`` of them at ``offset``."""
    left, used = dict(counts), dict.fromkeys(counts, 0)
    rows, sequence = [], 0
    for longest in sorted(counts, reverse=True):
        while left[longest]:
            left[longest] -= 1
            chosen = fullest(left, capacity - longest)
            left[longest] += 1
            chosen[longest] = chosen.get(longest, 0) + 1
            times, offset = min(left[n] // c for n, c in chosen.items()), 0
            for length, each in sorted(chosen.items(), reverse=True):
                rows.append((length, used[length], each, sequence, offset))
                used[length] += each * times
                left[length] -= each * times
                offset += each * length
            sequence += times
    return pd.DataFrame(rows, columns=["length", "start", "each", "sequence", "offset"])


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with a ``length`` of 1 to ``capacity``.

    Sequences are filled without gaps from offset 0. No piece is cut or left out."""
    ranked = numbered(pieces, "length", "_nth")
    counts = {int(r["length"]): r["count"] for r in pieces_by_length(ranked)}
    plan = plan_sequences(counts, capacity).sort_values(["length", "start"])
    plan = {name: plan[name].to_numpy(np.int64) for name in plan}
    places = (plan["length"] << 48) + plan["start"]

    def put(length: pd.Series, nth: pd.Series) -> pd.DataFrame:
        length, nth = length.to_numpy(np.int64), nth.to_numpy(np.int64)
        i = np.searchsorted(places, (length << 48) + nth, side="right") - 1
        sequence, inside = np.divmod(nth - plan["start"][i], plan["each"][i])
        return pd.DataFrame({"sequence_id": plan["sequence"][i] + sequence, "offset": plan["offset"][i] + inside * length})

    placed = F.pandas_udf(put, "sequence_id long, offset long")("length", "_nth")
    return ranked.withColumn("_at", placed).drop("_nth").select("*", "_at.*").drop("_at")


def pieces_by_length(ranked: DataFrame) -> list:
    """Number of pieces of each length: at most one row per possible length."""
    return ranked.groupBy("length").count().collect()
