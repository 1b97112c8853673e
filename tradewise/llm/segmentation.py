"""SentencePiece encoding with the N best segmentations, and exact decoding.

A forward pass finds the best score from the start of a string to each position.
These scores are an exact estimate of what is left for a backward A* search, so
the search completes segmentations in order of their scores. The new short parts of many texts
take their forward pass together, as arrays.
Some characters, the space above all, never follow another one inside a piece. The
lattice of a text falls apart before them: its N best follow from those of its parts.

The vocabulary gives merge ranks. Frequencies fall about as 1 / rank, so a piece
scores -log(1 + rank). Characters outside the vocabulary are spelled in bytes. Scores are kept as
whole millionths: sums are then exact, and equally good segmentations stay equal in any order.
"""

from __future__ import annotations

import heapq
import math
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, islice, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession

from tradewise.llm.texts import pieces as cut

MODEL = "piece_bpe_32k.model"
N_BEST = 4
UNIT = 1_000_000
BYTE_SCORE = -15 * UNIT
NEVER = -1 << 62
CACHED_PARTS = 300_000
CACHED_LENGTH = 40
PASS_PARTS = 10_000

ALTERNATIVES = "array<struct<score:double,changes:array<struct<at:int,removed:int,pieces:array<int>>>>>"


class Pieces:
    """A piece vocabulary with the best segmentations of the parts met so far."""

    def __init__(self, model: bytes, n_best: int = N_BEST):
        loaded = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.n_best = n_best
        # Each beginning of a piece, with the score and number of those that are pieces.
        self.scores: dict[str, tuple[int, int] | None] = {}
        self.bytes: dict[int, int] = {}
        self.spelled: list[bytes] = []
        inside = set()
        for i in range(loaded.get_piece_size()):
            piece = loaded.id_to_piece(i).replace("▁", " ")
            self.spelled.append(piece.encode())
            if loaded.is_byte(i):
                self.bytes[int(piece[3:5], 16)] = i
                self.spelled[i] = bytes([int(piece[3:5], 16)])
            elif loaded.is_control(i) or loaded.is_unknown(i):
                self.spelled[i] = b""
            else:
                for end in range(1, len(piece)):
                    self.scores.setdefault(piece[:end], None)
                self.scores[piece] = (-round(UNIT * math.log(1 - loaded.get_score(i))), i)
                inside.update(piece.lstrip(" ")[1:])
        if " " in inside:
            raise ValueError("a vocabulary with a space inside a piece can't be used")
        # No piece goes on with one of these digits after another character, so parts can start there.
        first = "".join(c for c in "0123456789" if c not in inside and f" {c}" not in self.scores)
        self.parts = re.compile(f" *[^ {first}]+| +" + (f"|[{first}][^ {first}]*" if first else ""))
        self.tree = Tree(self.scores)
        self.known = Known(self)
        self.searched: dict[str, list[tuple[int, tuple[int, ...]]]] = {}

    def best(self, part: str) -> tuple[tuple[int, ...], int, int]:
        """The best segmentation, its score, and how much less the next best one scores."""
        get, n = self.scores.get, len(part)
        top, second = [NEVER] * (n + 1), [NEVER] * (n + 1)
        last: list = [None] * (n + 1)
        top[0] = 0
        for start in range(n):
            here, end = top[start], start + 1
            hit = get(part[start:end], 0) or self.bytewise(part[start])
            while True:
                if hit:
                    to, was = here + hit[0], top[end]
                    if to > was:
                        next_best = second[start] + hit[0]
                        second[end] = was if was > next_best else next_best
                        top[end] = to
                        last[end] = (start, hit)
                    elif to > second[end]:
                        second[end] = to
                end += 1
                if end > n or (hit := get(part[start:end], 0)) == 0:
                    break
        ids: list[int] = []
        at = n
        while at:
            at, hit = last[at]
            ids += hit[:0:-1]
        return tuple(reversed(ids)), top[n], top[n] - second[n]

    def best_of_each(self, parts: list[str]) -> Iterator[tuple[tuple[int, ...], int, int]]:
        """What ``best`` gives for each of many short strings, from one pass over all of them."""
        sizes = np.fromiter(map(len, parts), np.int64, len(parts))
        ends = np.cumsum(sizes + 1) - 1  # each string is followed by one place that no piece covers
        begins = ends - sizes
        codes = np.frombuffer("\0".join([*parts, ""]).encode("utf-32-le"), np.uint32)
        start, end, gain, piece = self.tree.pieces(codes, ends)
        offset = np.arange(len(codes)) - np.repeat(begins, sizes + 1)
        order = np.argsort(offset[start].astype(np.uint16), kind="stable")
        start, end, gain, piece = start[order], end[order], gain[order], piece[order]
        top, second = np.full((2, len(codes)), NEVER)
        last = np.zeros(len(codes), np.int64)
        top[begins] = 0
        # Pieces that start equally far into their strings all end at different places.
        for low, high in pairwise(np.searchsorted(offset[start], np.arange(sizes.max() + 1)).tolist()):
            here, there, more = start[low:high], end[low:high], gain[low:high]
            to, was = top[here] + more, top[there]
            better = to > was
            second[there] = np.where(better, np.maximum(was, second[here] + more), np.maximum(second[there], to))
            top[there] = np.maximum(was, to)
            last[there[better]] = low + np.flatnonzero(better)
        chosen, at = [], ends
        while len(at):
            chosen.append(last[at])
            at = start[chosen[-1]]
            at = at[offset[at] > 0]
        used = np.concatenate(chosen)
        used = used[np.argsort(start[used])]
        ids, cuts = piece[used].tolist(), np.searchsorted(start[used], [*begins, len(codes)]).tolist()
        for (low, high), score, loss in zip(pairwise(cuts), top[ends].tolist(), (top - second)[ends].tolist()):
            found = ids[low:high]
            if min(found) < 0:
                found = chain.from_iterable((i,) if i >= 0 else self.bytewise(chr(~i))[1:] for i in found)
            yield tuple(found), score, loss

    def encode_all(self, texts: list[str]) -> Iterator[tuple[list[int], float, list[dict]]]:
        """What ``encode`` gives for each text; the short parts that aren't known yet are segmented together."""
        found = list(map(self.parts.findall, texts))
        parts = set().union(*found)
        new = parts.difference(self.known)
        if len(self.known) + len(new) > CACHED_PARTS:
            self.forget()
            new = parts
        waiting = list(islice((part for part in new if len(part) <= CACHED_LENGTH), CACHED_PARTS))
        for at in range(0, len(waiting), PASS_PARTS):
            some = waiting[at:at + PASS_PARTS]
            self.known.update(zip(some, self.best_of_each(some)))
        return map(self.join, found)

    def bytewise(self, letter: str) -> tuple:
        """Score and numbers of the byte pieces that spell a character."""
        code = letter.encode()
        return BYTE_SCORE * len(code), *(self.bytes[b] for b in code)

    def segment(self, part: str) -> list[tuple[int, tuple[int, ...]]]:
        """The N best segmentations of a string as (score, pieces), best first."""
        n = len(part)
        best = [0] + [NEVER] * n
        into: list[list[tuple[int, int, tuple[int, ...]]]] = [[] for _ in range(n + 1)]
        for start in range(n):
            for end in range(start + 1, n + 1):
                hit = self.scores.get(part[start:end], 0)
                if end == start + 1 and not hit:
                    hit = self.bytewise(part[start])
                if hit == 0:
                    break
                if hit:
                    into[end].append((start, hit[0], hit[1:]))
                    best[end] = max(best[end], best[start] + hit[0])
        done: list[tuple[int, tuple[int, ...]]] = []
        agenda = [(-best[n], n, 0, ())]
        while agenda and len(done) < self.n_best:
            total, at, tail, path = heapq.heappop(agenda)
            if not at:
                ids: list[int] = []
                while path:
                    ids += path[0]
                    path = path[1]
                done.append((-total, tuple(ids)))
                continue
            for start, score, ids in into[at]:
                heapq.heappush(agenda, (-(best[start] + score + tail), start, score + tail, (ids, path)))
        return done

    def search(self, part: str) -> list[tuple[int, tuple[int, ...]]]:
        """The N best segmentations, kept for short strings."""
        if part in self.searched:
            return self.searched[part]
        found = self.segment(part)
        if len(part) <= CACHED_LENGTH:
            self.searched[part] = found
        return found

    def forget(self) -> None:
        """Free the memory of all kept results."""
        self.known.clear()
        self.searched.clear()

    def encode(self, text: str) -> tuple[list[int], float, list[dict]]:
        """The best pieces, their score, and the next best segmentations as changes to the best."""
        return self.join(self.parts.findall(text))

    def join(self, parts: list[str]) -> tuple[list[int], float, list[dict]]:
        """The segmentations of a text from those of its parts."""
        ways = list(map(self.known.__getitem__, parts))
        segments = list(map(itemgetter(0), ways))
        ids = list(chain.from_iterable(segments))
        score = sum(map(itemgetter(1), ways))
        # A text's next best differ from the best where that costs least: search those parts alone.
        losses = list(map(itemgetter(2), ways))
        limit = max(heapq.nsmallest(self.n_best - 1, set(losses)), default=0)
        places: dict[str, list[int]] = {}
        for i in [i for i, loss in enumerate(losses) if loss <= limit]:
            places.setdefault(parts[i], []).append(i)
        single = []
        for part in heapq.nsmallest(self.n_best - 1, places, key=lambda p: (self.known[p][2], places[p][0])):
            (most, kept), *others = self.search(part)
            single += [(most - other, i, len(kept), changed) for i in places[part][:self.n_best - 1]
                       for other, changed in others]
        single.sort()
        before, at, done = {}, 0, 0
        for i in sorted({way[1] for way in single}):
            at, done = at + sum(map(len, segments[done:i])), i
            before[i] = at
        out, agenda = [], [(loss[0], (i,)) for i, loss in enumerate(single[:1])]
        while agenda and len(out) < self.n_best - 1:
            loss, chosen = heapq.heappop(agenda)
            if len({single[i][1] for i in chosen}) == len(chosen):
                changes = sorted(single[i][1:] for i in chosen)
                out.append({"score": (score - loss) / UNIT, "changes": [
                    {"at": before[i], "removed": removed, "pieces": changed}
                    for i, removed, changed in changes]})
            if (after := chosen[-1] + 1) < len(single):
                heapq.heappush(agenda, (loss + single[after][0], (*chosen, after)))
                heapq.heappush(agenda, (loss + single[after][0] - single[chosen[-1]][0], (*chosen[:-1], after)))
        return ids, score / UNIT, out

    def decode(self, ids: list[int]) -> str:
        """The text that the pieces spell."""
        return b"".join(map(self.spelled.__getitem__, ids)).decode(errors="replace")


class Tree:
    """The beginnings of all pieces as a tree in arrays, to look up many places of a text at once."""

    def __init__(self, scores: dict[str, tuple[int, int] | None]):
        number = {"": 0} | {beginning: i for i, beginning in enumerate(scores, 1)}
        letters = sorted({beginning[-1] for beginning in scores})
        self.width = len(letters) + 1
        self.letters = np.zeros(0x110000, np.uint16)
        self.letters[list(map(ord, letters))] = np.arange(1, self.width)
        steps = np.array([number[b[:-1]] * self.width + int(self.letters[ord(b[-1])]) for b in scores], np.int64)
        self.first = np.zeros(self.width, np.int64)
        self.first[steps[steps < self.width]] = np.flatnonzero(steps < self.width) + 1
        order = np.argsort(steps)
        self.steps, self.leads_to = np.append(steps[order], -1), order + 1
        self.gain, self.piece = np.array([(0, -1), *(hit or (0, -1) for hit in scores.values())], np.int64).T.copy()

    def pieces(self, codes: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, ...]:
        """Start, end, score and number of each piece found in code points; none covers the places ``ends``.

        A character that is no piece is spelled in bytes: its number is the complement of its code point.
        """
        letters = self.letters[codes].astype(np.int64)
        letters[ends] = 0
        free = np.ones(len(codes), bool)
        free[ends] = False
        state = self.first[letters]
        start, length, found = np.flatnonzero(state), 1, []
        state = state[start]
        free[start[self.piece[state] >= 0]] = False
        while len(start):
            whole = self.piece[state] >= 0
            found.append((start[whole], start[whole] + length, self.gain[state[whole]], self.piece[state[whole]]))
            step = state * self.width + letters[start + length]
            at = np.searchsorted(self.steps[:-1], step)
            on = self.steps[at] == step
            start, state, length = start[on], self.leads_to[at[on]], length + 1
        spelled = np.flatnonzero(free)
        code = codes[spelled].astype(np.int64)
        size = 1 + (code > 0x7F) + (code > 0x7FF) + (code > 0xFFFF)
        found.append((spelled, spelled + 1, BYTE_SCORE * size, ~code))
        return tuple(map(np.concatenate, zip(*found)))


class Known(dict):
    """Best segmentations by part; emptied when full, so its memory is bounded."""

    def __init__(self, pieces: Pieces):
        super().__init__()
        self.pieces = pieces

    def __missing__(self, part: str) -> tuple[tuple[int, ...], int, int]:
        found = self.pieces.best(part)
        if len(part) <= CACHED_LENGTH:
            if len(self) >= CACHED_PARTS:
                self.pieces.forget()
            self[part] = found
        return found


@lru_cache(2)
def loaded(content: bytes, n_best: int = N_BEST) -> Pieces:
    """The vocabulary of a model file's content, kept for the next batches of a task."""
    return Pieces(content, n_best)


def model(spark: SparkSession, path: str | None = None):
    """Broadcast a piece model; its size is fixed by the vocabulary (0.5 MB for 32,000 pieces)."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL), "rb") as file:
        return spark.sparkContext.broadcast(file.read())


def encode_texts(docs: DataFrame, model_path: str | None = None, n_best: int = N_BEST) -> DataFrame:
    """Pieces of each row of ``doc_id, text``.

    ``alternatives`` has the next best segmentations, each as changes to
    ``pieces``: from index ``at`` on, ``removed`` pieces give way to others.
    ``round_trip`` tells that the pieces decode to the very text. A NULL text
    counts as empty and has no pieces; repeated rows are each encoded; other
    columns are ignored.
    """
    content = model(docs.sparkSession, model_path)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = loaded(content.value, n_best)
        for batch in cut(batches, "text"):
            texts = [t or "" for t in batch.column("text").to_pylist()]
            ids, scores, others = zip(*vocabulary.encode_all(texts))
            change = pa.struct([("at", pa.int32()), ("removed", pa.int32()), ("pieces", pa.list_(pa.int32()))])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(map(len, ids), pa.int64()), pa.array(ids, pa.list_(pa.int32())),
                 pa.array(scores, pa.float64()),
                 pa.array(others, pa.list_(pa.struct([("score", pa.float64()), ("changes", pa.list_(change))]))),
                 pa.array([vocabulary.decode(i) == t for i, t in zip(ids, texts)])],
                ["doc_id", "n_pieces", "pieces", "score", "alternatives", "round_trip"])
        vocabulary.forget()  # the worker process lives on

    docs = docs.select("doc_id", "text")
    return docs.mapInArrow(encode, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_pieces long, "
                                   f"pieces array<int>, score double, alternatives {ALTERNATIVES}, round_trip boolean")


def decode_pieces(encoded: DataFrame, model_path: str | None = None) -> DataFrame:
    """The text of each row of ``doc_id, pieces``; NULL pieces give an empty text."""
    content = model(encoded.sparkSession, model_path)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = loaded(content.value)
        for batch in batches:
            texts = [vocabulary.decode(ids or []) for ids in batch.column("pieces").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(texts, pa.string())],
                                             ["doc_id", "text"])

    encoded = encoded.select("doc_id", "pieces")
    return encoded.mapInArrow(decode, f"doc_id {encoded.schema['doc_id'].dataType.simpleString()}, text string")


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Pieces of every document in ``folder``."""
    return encode_texts(spark.read.parquet(f"{folder}/documents.parquet"))
