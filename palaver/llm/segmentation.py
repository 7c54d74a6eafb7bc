"""SentencePiece encoding with sampled segmentations, and decoding.

The pieces a text can be cut into form a lattice. Segmentations are drawn from it without
replacement by the Gumbel top-k method: every segmentation's log-probability gets Gumbel
noise, and a best-first search emits them in the order of the noisy values. A subtree of
the search (a common beginning) carries the largest noisy value below it, drawn from the
subtree's exact probability, so only the paths that are emitted are ever walked.
"""

from __future__ import annotations

import heapq
import os
import re
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from palaver.llm.common import read_documents

MODEL = "piece_bpe_32k.model"
SAMPLES = 2
SEED = 42
#: Characters of text worked on at once (a longer text is worked on alone).
SLICE = 1_000_000
#: Bytes of different words whose pieces are remembered from slice to slice; beyond that all are forgotten.
REMEMBERED = 1_500_000

#: What branches off a path after its likelihood has fallen by exp(-FADED) can't come next;
#: this is looked up REACH pieces ahead, and further while it hasn't fallen so far.
FADED = 60.0
REACH = 128

# No piece crosses a line break or goes on after a blank, so these parts are independent.
PARTS = re.compile(r" *[^ \n]+| +|\n")
OUTPUT = "sample int, n_pieces int, log_probability double, log_inclusion double, pieces array<int>"


class Lattice:
    """Pieces of a SentencePiece model as a byte trie, with their log-probabilities.

    The model ranks its pieces by how early they were merged. Their probabilities follow
    Zipf's law on that rank. Characters without a piece of their own are spelled in bytes.
    """

    def __init__(self, model: bytes) -> None:
        from sentencepiece import SentencePieceProcessor

        vocabulary = SentencePieceProcessor(model_proto=model)
        pieces = [vocabulary.id_to_piece(i) for i in range(vocabulary.get_piece_size())]
        self.byte_ids = np.array([vocabulary.piece_to_id(f"<0x{b:02X}>") for b in range(256)], np.int32)
        special = {i for i in range(len(pieces)) if vocabulary.is_control(i) or vocabulary.is_unknown(i) or vocabulary.is_byte(i)}
        self.spelled: list[bytes] = [b"" if i in special else p.replace("▁", " ").encode() for i, p in enumerate(pieces)]
        for byte, i in enumerate(self.byte_ids.tolist()):
            self.spelled[i] = bytes([byte])
        weight = 1 / np.arange(2.0, len(pieces) + 2)
        self.cost = np.log(weight / weight.sum())
        self.cost[self.byte_ids] = self.cost[-1]
        rows: list[dict[int, int]] = [{}]
        ends = [-1]
        for i in range(len(pieces)):
            if i in special:
                continue
            node = 0
            for byte in self.spelled[i]:
                node = rows[node].setdefault(byte, len(rows))
                if node == len(rows):
                    rows.append({})
                    ends.append(-1)
            ends[node] = i
        self.ends = np.array(ends, np.int32)
        inner = [n for n, row in enumerate(rows) if row]
        self.row_of = np.zeros(len(rows), np.int32)  # row 0: no way on
        self.next = np.full((len(inner) + 1, 256), -1, np.int32)
        for at, node in enumerate(inner, 1):
            self.row_of[node] = at
            self.next[at, list(rows[node])] = list(rows[node].values())

    def edges(self, text: np.ndarray, stop: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """All pieces in the parts of ``text`` (bytes): start, end and id, by start. ``stop`` is each byte's part end."""
        at = np.arange(len(text))
        node, starts, ends, ids = np.zeros(len(text), np.int32), [], [], []
        depth = 0
        while len(at):
            node = self.next[self.row_of[node], text[at + depth]]
            on = node >= 0
            at, node = at[on], node[on]
            depth += 1
            found = self.ends[node] >= 0
            starts.append(at[found])
            ends.append(at[found] + depth)
            ids.append(self.ends[node[found]])
            on = at + depth < stop[at]
            at, node = at[on], node[on]
        start, end, piece = np.concatenate(starts), np.concatenate(ends), np.concatenate(ids)
        opens = (text & 0xC0) != 0x80
        after = np.r_[np.flatnonzero(opens)[1:], len(text)]
        whole = np.zeros(len(text) + 1, np.int64)
        whole[np.flatnonzero(opens)] = after
        spelled = np.zeros(len(text), bool)
        spelled[start[end == whole[start]]] = True
        loose = np.flatnonzero(~np.repeat(spelled[opens], np.diff(np.r_[np.flatnonzero(opens), len(text)])))
        start, end = np.r_[start, loose], np.r_[end, loose + 1]
        piece = np.r_[piece, self.byte_ids[text[loose]]]
        order = np.sort(start << 32 | np.arange(len(start))) & 0xFFFFFFFF  # as a stable argsort, but faster
        return start[order], end[order], piece[order]


@lru_cache(maxsize=1)
def lattice_of(model: bytes) -> Lattice:
    return Lattice(model)


def _uniform(keys: np.ndarray, counter: np.ndarray) -> np.ndarray:
    """Repeatable uniform numbers in (0, 1) from a row's key and a counter (SplitMix64)."""
    x = keys + counter.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return ((x ^ (x >> np.uint64(31))) >> np.uint64(11)).astype(np.float64) * 2.0 ** -53 + 2.0 ** -54


class Parts:
    """The parts of texts met so far with the pieces in them, so that a word is looked up and weighed only once.

    Part i has the bytes part_start[i] to part_stop[i]; the pieces from byte b on are first[b] to first[b + 1].
    """

    def __init__(self, lattice: Lattice) -> None:
        self.lattice = lattice
        self._forget()

    def _forget(self) -> None:
        self.numbers: defaultdict[str, int] = defaultdict()
        self.numbers.default_factory = self.numbers.__len__
        self.part_start = self.part_stop = np.zeros(0, np.int64)
        self.start = self.end = self.piece = np.zeros(0, np.int32)
        self.first = np.zeros(1, np.int32)
        self.share = self.upto = np.zeros(0)

    def number(self, parts: list[str]) -> np.ndarray:
        """The parts' numbers. Earlier numbers may be void afterwards."""
        if len(self.first) > REMEMBERED:
            self._forget()
        known = len(self.numbers)
        numbers = np.fromiter(map(self.numbers.__getitem__, parts), np.int64, len(parts))
        if len(self.numbers) > known:
            self._add([name.encode() for name in islice(self.numbers, known, None)])
        return numbers

    def _add(self, spelled: list[bytes]) -> None:
        lengths = np.fromiter(map(len, spelled), np.int64, len(spelled))
        stops = np.cumsum(lengths)
        stop = np.repeat(stops, lengths)
        start, end, piece = self.lattice.edges(np.frombuffer(b"".join(spelled), np.uint8), stop)
        first = np.r_[0, np.cumsum(np.bincount(start, minlength=len(stop)))]
        share, upto = self._weigh(start, end, piece, first, lengths, stop)
        bytes_, pieces = len(self.first) - 1, len(self.start)
        after = lambda held, more: np.concatenate([held, more.astype(held.dtype)])
        self.part_start, self.part_stop = after(self.part_start, stops - lengths + bytes_), after(self.part_stop, stops + bytes_)
        self.start, self.end, self.piece = after(self.start, start + bytes_), after(self.end, end + bytes_), after(self.piece, piece)
        self.first = after(self.first, first[1:] + pieces)
        self.share, self.upto = after(self.share, share), after(self.upto, upto)

    def _weigh(self, start: np.ndarray, end: np.ndarray, piece: np.ndarray, first: np.ndarray, lengths: np.ndarray,
               stop: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Probability of each piece among those that start at the same byte, alone and with those before it.

        Works back from the parts' ends: the mass of a place is the sum over its pieces of
        their probability times the mass where they end.
        """
        cost = self.lattice.cost[piece]
        mass = np.zeros(len(stop) + 1)
        ahead = stop[start] - start  # bytes from the piece's start to the part's end
        order = np.argsort(ahead.astype(np.min_scalar_type(int(ahead.max(initial=0)))), kind="stable")  # short numbers sort faster
        borders = np.searchsorted(ahead[order], np.arange(1, lengths.max() + 2))
        value = np.empty(len(start))
        inner = end < stop[start]
        for a, b in zip(borders[:-1], borders[1:]):
            if a == b:
                continue
            rows = order[a:b]
            value[rows] = cost[rows] + np.where(inner[rows], mass[end[rows]], 0.0)
            at = start[rows]
            heads = np.flatnonzero(np.r_[True, at[1:] != at[:-1]])
            mass[at[heads]] = np.logaddexp.reduceat(value[rows], heads)
        share = np.exp(value - mass[start])
        total = np.cumsum(share)
        upto = total - np.r_[0.0, total][first[start]]
        upto[first[1:][first[1:] > first[:-1]] - 1] = 2.0  # the last piece takes what is left
        return share, upto


class Sampler:
    """Draws segmentations of several texts from one shared lattice of their distinct parts."""

    def __init__(self, known: Parts, texts: list[str], keys: np.ndarray) -> None:
        found = [PARTS.findall(" " + t) if t else [] for t in texts]
        self.keys = keys
        self.first_part = np.r_[0, np.cumsum([len(f) for f in found])].astype(np.int64)
        self.parts = known.number(list(chain.from_iterable(found)))
        self.part_start, self.part_stop = known.part_start, known.part_stop
        self.start, self.end, self.piece, self.first = known.start, known.end, known.piece, known.first
        self.share, self.upto = known.share, known.upto

    def walk(self, docs: np.ndarray, part: np.ndarray, place: np.ndarray, salt: int) -> list[np.ndarray]:
        """Draw a path to the end of each text in ``docs``, from a place within its part ``part``.

        ``place`` is a byte of the lattice, or -1 for the start of the part. Returns per
        text the edges taken.
        """
        counts = self.first_part[docs + 1] - part
        owner = np.repeat(np.arange(len(docs)), counts)
        heads = np.r_[0, np.cumsum(counts)]
        within = np.arange(heads[-1]) - np.repeat(heads[:-1], counts)
        kind = self.parts[np.repeat(part, counts) + within]
        at = self.part_start[kind].copy()
        resumed = (place >= 0) & (counts > 0)
        at[heads[:-1][resumed]] = place[resumed]
        stop = self.part_stop[kind]
        key = self.keys[docs][owner]
        # the counter names the text's own part and byte, so a row's draws don't depend on its neighbours
        counter = ((within + np.repeat(part - self.first_part[docs], counts)).astype(np.uint64) << np.uint64(20)) + np.uint64(salt << 56)
        active = np.flatnonzero(at < stop)
        steps, taken = [], []
        while len(active):
            here = at[active]
            pick = _uniform(key[active], counter[active] + (here - self.part_start[kind[active]]).astype(np.uint64))
            edge = self.first[here]
            more = np.flatnonzero(pick > self.upto[edge])
            while len(more):
                edge[more] += 1
                more = more[pick[more] > self.upto[edge[more]]]
            steps.append(active)
            taken.append(edge)
            at[active] = self.end[edge]
            active = active[at[active] < stop[active]]
        if not steps:
            return [np.zeros(0, np.int64) for _ in docs]
        ends = np.cumsum(np.bincount(np.concatenate(steps), minlength=len(owner)))
        at = np.r_[0, ends]  # where each part's edges begin
        path = np.empty(at[-1], np.int32)
        for step, (active, edge) in enumerate(zip(steps, taken)):
            path[at[active] + step] = edge
        return np.split(path, at[heads[1:-1]])

    def top(self, samples: int) -> list[list[tuple[np.ndarray, float, float]]]:
        """Per text up to ``samples`` distinct segmentations: edges, log-probability, noisy value; then the threshold."""
        everyone = np.arange(len(self.keys))
        best = -np.log(-np.log(_uniform(self.keys, np.full(len(everyone), 1 << 62))))
        # an open beginning: (-noisy value, tie, edges before it, edges already used there)
        open_: list[list] = [[(-g, 0, np.zeros(0, np.int64), ())] for g in best]
        found: list[list] = [[] for _ in everyone]
        for turn in range(samples):
            chosen = [(d, heapq.heappop(open_[d])) for d in everyone if open_[d]]
            if not chosen:
                break
            docs = np.array([d for d, _ in chosen])
            heads, parts, places = [], [], []
            for d, (_, _, before, used) in chosen:
                part, place = int(self.first_part[d]), -1
                if used:
                    part, place = self._locate(d, before)
                    left = np.array([e for e in range(self.first[place], self.first[place + 1]) if e not in used])
                    odds = np.cumsum(self.share[left])
                    pick = float(_uniform(self.keys[d:d + 1], np.array([(1 << 61) + turn]))[0]) * odds[-1]
                    edge = int(left[min(np.searchsorted(odds, pick), len(left) - 1)])
                    before = np.r_[before, edge]
                    place = int(self.end[edge])
                    if place >= self.part_stop[self.parts[part]]:
                        part, place = part + 1, -1
                heads.append(before)
                parts.append(part)
                places.append(place)
            tails = self.walk(docs, np.array(parts, np.int64), np.array(places, np.int64), turn)
            for (d, (value, _, stem, used)), head, tail in zip(chosen, heads, tails):
                path = np.concatenate([head, tail]) if len(head) else tail
                logs = np.log(self.share[path])
                found[d].append((path, float(logs.sum()), -value))
                self._open(open_[d], int(d), path, logs, len(stem), used, -value, turn, samples - turn)
        return [[*f, -o[0][0] if o else -np.inf] for f, o in zip(found, open_)]

    def _locate(self, doc: int, before: np.ndarray) -> tuple[int, int]:
        """Part and byte at which the text goes on after the edges ``before``."""
        part = int(self.first_part[doc])
        place = -1
        for edge in before.tolist():
            place = int(self.end[edge])
            if place >= self.part_stop[self.parts[part]]:
                part, place = part + 1, -1
        return part, place if place >= 0 else int(self.part_start[self.parts[part]])

    def _open(self, heap: list, doc: int, path: np.ndarray, logs: np.ndarray, stem: int, used: tuple, bound: float,
              turn: int, needed: int) -> None:
        """Add what branches off ``path`` from edge ``stem`` on, each with its largest noisy value below ``bound``.

        Only the ``needed`` largest can still be reached.
        """
        if stem >= len(path):
            return
        gone = np.cumsum(logs[:stem + REACH]) if len(logs) > stem + REACH else np.cumsum(logs)
        while len(gone) < len(logs) and gone[-1] > gone[stem] - FADED:
            gone = np.cumsum(logs[:2 * len(gone)])
        rest = 1.0 - self.share[path[stem:len(gone)]]
        taken = (*used, int(path[stem]))
        place = self.start[taken[0]]
        rest[0] = 1.0 - self.share[list(taken)].sum() if len(taken) < self.first[place + 1] - self.first[place] else 0.0
        steps = np.flatnonzero(rest > 1e-15) + stem
        draws = -np.log(_uniform(np.full(len(steps), self.keys[doc]), (1 << 60) + (turn << 40) + steps))
        before = gone[steps] - logs[steps]
        below = np.log(draws) - before - np.log(rest[steps - stem])
        best = np.argpartition(below, needed)[:needed] if len(below) > needed else np.arange(len(below))
        for i, value in zip(best.tolist(), np.logaddexp(-bound, below[best]).tolist()):
            t = int(steps[i])
            heapq.heappush(heap, (value, turn << 40 | t, path[:t], taken if t == stem else (int(path[t]),)))


def _encode(lattice: Lattice, texts: list[str], keys: np.ndarray, samples: int, known: Parts | None = None) -> tuple[list, ...]:
    sampler = Sampler(known or Parts(lattice), texts, keys)
    row, rank, logs, inclusion, pieces = [], [], [], [], []
    for d, (*found, threshold) in enumerate(sampler.top(samples)):
        for i, (path, log, _) in enumerate(found):
            row.append(d)
            rank.append(i + 1)
            logs.append(log)
            over = log - threshold  # inclusion: 1 - exp(-exp(over))
            inclusion.append(0.0 if over > 4 else over if over < -30 else float(np.log(-np.expm1(-np.exp(over)))))
            pieces.append(sampler.piece[path])
    return row, rank, logs, inclusion, pieces


def sample_segmentations(docs: DataFrame, model: str, samples: int = SAMPLES, seed: int = SEED) -> DataFrame:
    """Up to ``samples`` distinct segmentations of each whole text, most favoured first.

    Returns doc_id, sample (from 1), n_pieces, log_probability, log_inclusion (of being among
    the drawn, given the next value not drawn) and pieces (ids of the model at the path
    ``model``). The draws depend on seed and doc_id only. A text with fewer segmentations
    gives all of them; an empty text or none gives one without pieces.
    """
    with open(model, "rb") as file:
        content = file.read()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lattice = lattice_of(content)
        known = Parts(lattice)
        for batch in batches:
            lengths = np.cumsum(batch.column("_length").to_numpy(zero_copy_only=False))
            cuts = np.flatnonzero(np.diff(lengths // SLICE, prepend=0)).tolist()
            for a, b in zip([0, *cuts], [*cuts, len(batch)]):
                if a == b:
                    continue
                part = batch.slice(a, b - a)
                keys = part.column("_key").to_numpy().view(np.uint64)
                row, rank, logs, inclusion, pieces = _encode(lattice, part.column("_text").to_pylist(), keys, samples, known)
                offsets = np.r_[0, np.cumsum([len(p) for p in pieces])].astype(np.int32)
                yield pa.RecordBatch.from_arrays([
                    part.column("doc_id").take(pa.array(row, pa.int64())), pa.array(rank, pa.int32()),
                    pa.array(np.diff(offsets)), pa.array(logs, pa.float64()), pa.array(inclusion, pa.float64()),
                    pa.ListArray.from_arrays(offsets, np.concatenate(pieces).astype(np.int32))],
                    ["doc_id", "sample", "n_pieces", "log_probability", "log_inclusion", "pieces"])

    text = F.coalesce("text", F.lit(""))
    return (docs.select("doc_id", text.alias("_text"), F.length(text).alias("_length"),
                        F.xxhash64(F.lit(seed), "doc_id").alias("_key"))
            .mapInArrow(encode, f"doc_id {dict(docs.dtypes)['doc_id']}, {OUTPUT}"))


def decode_pieces(pieces: Column, model: str) -> Column:
    """The text that a list of piece ids spells."""
    with open(model, "rb") as file:
        content = file.read()

    @F.pandas_udf("string")
    def decode(rows):
        spelled = lattice_of(content).spelled
        return rows.map(lambda ids: b"".join(map(spelled.__getitem__, ids)).decode(errors="replace")[1:])
    return decode(pieces)


def default_model() -> str:
    """The SentencePiece model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], MODEL)


def segmentations(spark: SparkSession, folder: str) -> DataFrame:
    """Sampled segmentations of all documents."""
    return sample_segmentations(read_documents(spark, folder), default_model())
