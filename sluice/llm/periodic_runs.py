"""Finds stretches of text that repeat themselves word for word, and collapses each to its first round.

Words go one by one into a suffix automaton. Its suffix links form a tree in which the path from a
prefix's state to the root holds all endings of that prefix. A link-cut tree keeps, for pieces of such
paths, where their strings ended last. Accessing a prefix's path recolours it with the new end. Each piece
met on the way gives a distance between the previous and the new end; if the piece's longest string
spans it, the text repeats at that distance, and the repetition is followed to its end.

Most text holds no repetition, and only the words that may lie in one go through the automaton: in a run, each
sequence of a few words occurs again nearby, so words without such a sequence part the text. Hashes find
these for many documents at a time; equal hashes of different words only let more text through."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
BATCH_WORDS = 500_000


class SuffixAutomaton:
    """States from 1, the root, on: ``longest`` is the length of a state's longest string, ``links`` its
    suffix link, and ``ends`` has the state of each prefix."""

    def __init__(self, words: list[bytes]):
        self.longest, self.links, self.ends = [0, 0], [0, 0], []
        steps: list[dict[bytes, int]] = [{}, {}]
        longest, links, last = self.longest, self.links, 1
        for word in words:
            state, at = len(longest), last
            longest.append(longest[last] + 1)
            links.append(1)
            steps.append({})
            while at and word not in steps[at]:
                steps[at][word] = state
                at = links[at]
            if at:
                to = steps[at][word]
                if longest[to] != longest[at] + 1:
                    copy = len(longest)
                    longest.append(longest[at] + 1)
                    links.append(links[to])
                    steps.append(steps[to].copy())
                    links[to] = copy
                    while at and steps[at].get(word) == to:
                        steps[at][word] = copy
                        at = links[at]
                    to = copy
                links[state] = to
            self.ends.append(state)
            last = state


class LastEnds:
    """A link-cut tree over suffix links. Each preferred path is a splay tree ordered by depth, whose
    root knows where the path's strings ended last (0: nowhere yet)."""

    def __init__(self, automaton: SuffixAutomaton):
        size = len(automaton.links)
        self.longest, self.up = automaton.longest, list(automaton.links)
        self.above, self.below, self.end = [0] * size, [0] * size, [0] * size

    def splay(self, x: int) -> None:
        """Make ``x`` the root of its path's splay tree."""
        up, above, below = self.up, self.above, self.below

        def rotate(x: int, p: int) -> None:
            g = up[p]
            if above[g] == p:
                above[g] = x
            elif below[g] == p:
                below[g] = x
            if above[p] == x:
                above[p], below[x] = below[x], p
                if above[p]:
                    up[above[p]] = p
            else:
                below[p], above[x] = above[x], p
                if below[p]:
                    up[below[p]] = p
            up[x], up[p] = g, x

        p = up[x]
        if not p or (above[p] != x and below[p] != x):
            return
        while p and (above[p] == x or below[p] == x):
            g, top = up[p], p
            if g and (above[g] == p or below[g] == p):
                top = g
                rotate(*((p, g) if (above[g] == p) == (above[p] == x) else (x, p)))
            rotate(x, up[x])
            self.end[x] = self.end[top]
            p = up[x]

    def access(self, state: int, end: int) -> Iterator[tuple[int, int]]:
        """Recolour the path from ``state`` to the root with ``end``. Yields, for each piece that ended
        somewhere before, that end and the length of its longest string."""
        x, lower = state, 0
        while x:
            self.splay(x)
            before = self.end[x]
            if before:
                yield before, self.longest[x]
            self.end[self.below[x]] = before
            self.below[x] = lower
            lower, x = x, self.up[x]
        self.splay(state)
        self.end[state] = end


def runs_of(words: list[bytes], exponent: int = 2, shortest: int = 2) -> list[tuple[int, int, int]]:
    """``start, length, period`` of all runs, by start, then period.

    A run is a stretch with a smallest period, no shorter than ``shortest`` and than ``exponent`` (2 or
    more) periods, that no neighbouring word extends."""
    automaton = SuffixAutomaton(words)
    tree, found, until = LastEnds(automaton), [], {}
    for end, state in enumerate(automaton.ends, 1):
        for before, length in tree.access(state, end):
            period = end - before
            if length < (exponent - 1) * period or until.get(period, 0) >= end:
                continue
            stop = end
            while stop < len(words) and words[stop] == words[stop - period]:
                stop += 1
            until[period] = stop
            start = before - length
            if stop - start >= shortest:
                found.append((start, stop - start, period))
    return sorted(found)


def stretches(hashes: np.ndarray, owners: np.ndarray, exponent: int, shortest: int) -> Iterator[tuple[int, int]]:
    """Bounds of the stretches of words that may hold runs. ``hashes`` are the words', in order, and
    ``owners`` number their texts.

    A run of period q and at least max(shortest, exponent * q) words holds every sequence of ``width`` words
    once more, q words on or back. The search is repeated inside of what it leaves, as long as that shrinks."""
    width = min(max(shortest, exponent * q) - 2 * q + 1 for q in range(1, shortest + 1))
    places = np.arange(len(hashes))
    while len(places) >= width:
        parts = np.cumsum(np.diff(places, prepend=places[0]) != 1) + owners[places]
        grams = parts[:len(parts) - width + 1].astype(np.uint64)
        for i in range(width):
            grams = grams * np.uint64(0x9E3779B97F4A7C15) + hashes[places[i:len(places) - width + 1 + i]]
        whole = parts[width - 1:] == parts[:len(parts) - width + 1]
        order = np.sort(grams[whole])
        again = whole & np.isin(grams, order[1:][order[1:] == order[:-1]])
        held = np.zeros(len(places) + 1, np.int64)
        starts = np.flatnonzero(again)
        np.add.at(held, starts, 1)
        np.add.at(held, starts + width, -1)
        left = places[np.cumsum(held[:-1]) > 0]
        if len(left) > 0.9 * len(places):
            places = left
            break
        places = left
    if len(places) < shortest:
        return
    cuts = np.flatnonzero((np.diff(places) != 1) | (np.diff(owners[places]) != 0)) + 1
    for start, stop in zip([0, *cuts], [*cuts, len(places)]):
        if stop - start >= shortest:
            yield int(places[start]), int(places[stop - 1]) + 1


def collapsed(words: list[bytes], runs: list[tuple[int, int, int]]) -> str:
    """The text without what follows the first period of a run, its words one space apart."""
    for start, length, period in runs:
        words[start + period:start + length] = [None] * (length - period)
    return b" ".join(filter(None, words) if runs else words).decode()


def periodic_runs(text: Column, exponent: int = 4, shortest: int = 6) -> Column:
    """``runs, collapsed`` of a text: its runs (``start, length, period`` in words, from word 0) by start, then
    period, and the text without the repetitions. White space is ASCII's. A null or empty text has
    no runs and collapses to an empty one."""
    def batch(texts: list[list[bytes]]) -> Iterator[tuple[list, str]]:
        sizes = [len(words) for words in texts]
        hashes = np.fromiter((hash(w) for words in texts for w in words), np.int64, sum(sizes)).view(np.uint64)
        owners = np.repeat(np.arange(len(texts)), sizes)
        first = np.cumsum([0, *sizes])
        runs = [[] for _ in texts]
        for start, stop in stretches(hashes, owners, exponent, shortest):
            owner = int(owners[start])
            at = start - int(first[owner])
            runs[owner] += [(at + s, n, q) for s, n, q in runs_of(texts[owner][at:at + stop - start], exponent, shortest)]
        for words, found in zip(texts, runs):
            yield [dict(zip(("start", "length", "period"), run)) for run in found], collapsed(words, found)

    def search(column: pa.Array) -> pa.Array:
        found, texts, size = [], [], 0
        for i, value in enumerate(column.cast(pa.binary()), 1):
            texts.append((value.as_py() or b"").split())
            size += len(texts[-1])
            if size >= BATCH_WORDS or i == len(column):
                found += batch(texts)
                texts, size = [], 0
        return pa.StructArray.from_arrays([pa.array([f[0] for f in found], pa.list_(RUN)),
                                           pa.array([f[1] for f in found], pa.string())], ["runs", "collapsed"])

    return F.arrow_udf(search, "runs array<struct<start: long, length: long, period: long>>, collapsed string")(text)
