"""Several different segmentations of each text, sampled without replacement.

Models learn more robustly from text that is split into pieces in more than one way. All ways to
split a text form a lattice; its pieces' weights give each way a probability. Adding independent
Gumbel noise to the logarithms and taking the k largest draws k different ways without
replacement. A best-first search finds them without listing the others: it keeps sets of
segmentations that share a beginning, each with the largest noisy value in it, opens the best set,
and splits what is left of it by the first piece that differs.

A block of texts is worked on at once. Each distinct word has its lattice built once a block, and
numpy takes one step along all words at a time. Decoding looks up the bytes of all pieces at once.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

SPACE = "▁"
MODEL = "piece_bpe_32k.model"
SEGMENTATIONS = "rank int, ids array<int>, log_prob double, inclusion double"
CHAR_BITS = 21
BLOCK_BYTES = 2_000_000


class Lattice:
    """All ways to split each of some words, as a graph.

    A node is a place in a word; the last node stands for the end of every word. An edge is a piece,
    from the place where it starts to the place after it. Nodes are numbered by their distance to
    the end of their word, and edges by their first node. ``prob`` is the chance of a piece given
    its start, over all that may follow, so picking piece by piece samples whole words.
    """

    def __init__(self, segmenter: Segmenter, words: pa.Array):
        text = "".join(words.to_pylist())
        chars = np.frombuffer(text.replace(" ", SPACE).encode("utf-32-le"), np.uint32).astype(np.int64)
        sizes = pc.utf8_length(words).to_numpy().astype(np.int64)
        n, ends = len(chars), np.cumsum(sizes)
        left = np.repeat(ends, sizes) - np.arange(n)
        order = np.argsort(left, kind="stable")
        number = np.empty(n, np.int64)
        number[order] = np.arange(n)
        self.end, self.sizes, self.start = n, sizes, number[ends - sizes]

        source, target, length, unit, weight = segmenter.edges(chars, left, order, number)
        by_source = np.argsort(source, kind="stable")
        self.source, self.target, self.length, self.unit = (x[by_source] for x in (source, target, length, unit))
        weight, degree = weight[by_source], np.bincount(source, minlength=n)
        self.first = np.concatenate([[0], np.cumsum(degree)])

        # Logarithm of the summed weights of all ways from a node to the end of its word.
        total = np.zeros(n + 1)
        bounds = np.concatenate([[0], np.cumsum(np.bincount(left)[1:])]) if n else [0]
        for a, b in zip(bounds[:-1], bounds[1:]):
            edges = slice(self.first[a], self.first[b])
            value = weight[edges] + total[self.target[edges]]
            starts = self.first[a:b] - self.first[a]
            top = np.maximum.reduceat(value, starts)
            total[a:b] = top + np.log(np.add.reduceat(np.exp(value - np.repeat(top, degree[a:b])), starts))
        self.log_prob = weight + total[self.target] - total[self.source]
        self.prob = np.exp(self.log_prob)
        self.sums = np.concatenate([[0.0], np.cumsum(self.prob), [np.inf]])
        # Logarithm of the chance of any other piece from the same place; -inf if there is none.
        self.log_others = np.where(degree[self.source] > 1, np.log(np.maximum(1 - self.prob, 1e-18)), -np.inf)

    def walk(self, node: np.ndarray, at: np.ndarray, draws: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Random edges from each node to the end of its word, one node after the other, and their counts.

        ``at`` is the place of each node's random number in ``draws``; each character has one.
        """
        counts = np.zeros(len(node), np.int64)
        who = np.nonzero(node < self.end)[0]
        node, at, steps = node[who], at[who], []
        while len(who):
            a, b = self.first[node], self.first[node + 1]
            low = self.sums[a]
            goal = low + draws[at] * (self.sums[b] - low)
            edge, short = a, np.nonzero(self.sums[a + 1] <= goal)[0]
            while len(short):
                edge[short] += 1
                short = short[self.sums[edge[short] + 1] <= goal[short]]
            edge = np.minimum(edge, b - 1)
            steps.append((who, edge))
            counts[who] += 1
            node, at = self.target[edge], at + self.length[edge]
            on = node < self.end
            who, node, at = who[on], node[on], at[on]
        offsets = np.cumsum(counts) - counts
        edges = np.empty(int(counts.sum()), np.int64)
        for i, (who, edge) in enumerate(steps):
            edges[offsets[who] + i] = edge
        return edges, counts


class Search:
    """Best-first search for the segmentations of one text with the largest noisy values.

    ``sets`` is a heap of (negative value, tie breaker, path, barred): all segmentations that begin
    with the edges of ``path`` and go on with one that is not ``barred``.
    """

    def __init__(self, lattice: Lattice, words: np.ndarray, seed: int):
        self.lattice, self.nodes = lattice, lattice.start[words]
        self.ends = np.cumsum(lattice.sizes[words])
        self.starts = self.ends - lattice.sizes[words]
        self.noise = np.random.default_rng(seed)
        self.sets = [(-float(self.noise.gumbel()), 0, np.empty(0, np.int64), ())]
        self.found: list[tuple[np.ndarray, float]] = []
        self.ties = 0

    def open(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Take the best set; return the nodes to walk on from, their places, and random numbers."""
        value, _, path, self.barred = heappop(self.sets)
        self.value, self.depth, lat = -value, len(path), self.lattice
        if self.barred:
            free = self._free()
            sums = np.cumsum(lat.prob[free])
            pick = np.searchsorted(sums, self.noise.random() * sums[-1], "right")
            path = np.append(path, free[min(pick, len(free) - 1)])
        self.path = path
        place = int(lat.length[path].sum())
        word = np.searchsorted(self.ends, place, "right")
        nodes, places = self.nodes[word:].copy(), self.starts[word:] - place
        if len(places) and places[0] < 0:
            nodes[0], places[0] = lat.target[path[-1]], 0
        return nodes, places, self.noise.random(int(self.ends[-1]) - place)

    def close(self, walked: np.ndarray, k: int) -> None:
        """Note the segmentation found and split the rest of its set by the first edge that differs."""
        lat, path, depth = self.lattice, np.concatenate([self.path, walked]), self.depth
        logs = lat.log_prob[path]
        sums = np.cumsum(logs)
        self.found.append((path, float(sums[-1])))
        mass = (sums - logs + lat.log_others[path])[depth:]
        if self.barred:
            free = self._free()
            others = lat.prob[free[free != path[depth]]].sum()
            mass[0] = sums[depth] - logs[depth] + np.log(others) if others > 0 else -np.inf
        noisy = mass - np.log(self.noise.standard_exponential(len(mass)))
        keep = k + 1 - len(self.found)
        best = np.argpartition(-noisy, keep)[:keep] if len(noisy) > keep else np.arange(len(noisy))
        for i in best[noisy[best] > -np.inf].tolist():
            at = depth + i
            # No value in what is left may exceed that of the whole set.
            value = -float(np.logaddexp(-self.value, -noisy[i]))
            self.ties += 1
            heappush(self.sets, (-value, self.ties, path[:at], (self.barred if i == 0 else ()) + (int(path[at]),)))

    def _free(self) -> np.ndarray:
        node = self.lattice.source[self.barred[0]]
        return np.array([e for e in range(self.lattice.first[node], self.lattice.first[node + 1]) if e not in self.barred])

    def inclusion(self, log_prob: float) -> float:
        """The chance of reaching the best value left out."""
        limit = -self.sets[0][0] if self.sets else -np.inf
        return float(-np.expm1(-np.exp(min(700.0, log_prob - limit))))


class Segmenter:
    """Samples segmentations of whole texts with the pieces of a SentencePiece model, and decodes them.

    A BPE model's scores are merge ranks, so a piece of rank r weighs 1 / (1 + r), as word
    frequencies do; ``sharpness`` is its exponent. Characters without a piece become their bytes.
    """

    def __init__(self, model: bytes, sharpness: float = 1.0):
        sp = sentencepiece.SentencePieceProcessor(model_proto=model)
        pieces = {sp.id_to_piece(i): i for i in range(sp.vocab_size()) if not (sp.is_control(i) or sp.is_byte(i) or sp.is_unknown(i))}
        if any(SPACE in p.lstrip(SPACE) for p in pieces):
            raise ValueError("pieces that run across words are not supported")
        # A tree of all beginnings of pieces; a step is keyed by the beginning so far and a character.
        tree = {"": 0}
        for piece in pieces:
            for i in range(1, len(piece) + 1):
                tree.setdefault(piece[:i], len(tree))
        steps = sorted((tree[p[:-1]] << CHAR_BITS | ord(p[-1]), n) for p, n in tree.items() if p)
        self.keys = np.array([s[0] for s in steps] + [1 << 62])
        self.next = np.array([s[1] for s in steps] + [0])
        # The same steps as a table for the commonest characters, ASCII and the space mark.
        self.column = np.zeros(1 << CHAR_BITS, np.uint8)
        self.column[[*range(1, 128), ord(SPACE)]] = np.arange(1, 129)
        self.common = np.zeros((len(tree), 129), np.int32)
        before, char = self.keys[:-1] >> CHAR_BITS, self.keys[:-1] & (1 << CHAR_BITS) - 1
        self.common[before, self.column[char]] = self.next[:-1]
        self.common[:, 0] = 0
        self.piece = np.full(len(tree), -1)
        self.piece[[tree[p] for p in pieces]] = list(pieces.values())
        self.weight = -sharpness * np.log([1 - min(0.0, sp.get_score(i)) for i in range(sp.vocab_size())])
        self.rare = -sharpness * np.log(sp.vocab_size())
        self.bytes = np.array([sp.piece_to_id(f"<0x{b:02X}>") for b in range(256)])
        # What each piece spells within a text, then what each spells at its start, without the extra space.
        self.model, spelled = sp, [b""] * sp.vocab_size()
        for piece, i in pieces.items():
            spelled[i] = piece.replace(SPACE, " ").encode()
        starts = [s.removeprefix(b" ") for s in spelled]
        for b, i in enumerate(self.bytes.tolist()):
            if sp.is_byte(i):
                spelled[i] = starts[i] = bytes([b])
        self.spelled = pa.array(spelled + starts, pa.binary())
        self.plain = np.array([s != b"" for s in spelled])

    def step(self, state: np.ndarray, char: np.ndarray) -> np.ndarray:
        """Where each beginning of a piece leads with one more character; 0 if no piece goes on so."""
        column = self.column[char]
        after = self.common[state, column].astype(np.int64)
        rare = np.nonzero(column == 0)[0]
        if len(rare):
            key = state[rare] << CHAR_BITS | char[rare]
            slot = np.searchsorted(self.keys, key)
            after[rare] = np.where(self.keys[slot] == key, self.next[slot], 0)
        return after

    def edges(self, chars: np.ndarray, left: np.ndarray, order: np.ndarray, number: np.ndarray) -> tuple[np.ndarray, ...]:
        """Source, target, length, unit and log weight of every piece that fits into the words.

        A unit is a piece id, or -1 minus the character that is spelled in bytes.
        """
        end, found = len(chars), []
        at, state, length = order, np.zeros(end, np.int64), 0
        while len(at):
            state = self.step(state, chars[at + length])
            fits = state > 0
            unit = self.piece[state]
            length += 1
            if length == 1:
                spelled = at[unit < 0]
                n_bytes = 1 + sum((chars[spelled] >= limit).astype(np.int64) for limit in (0x80, 0x800, 0x10000))
                found.append((spelled, 1, -1 - chars[spelled], self.rare * n_bytes))
            found.append((at[unit >= 0], length, unit[unit >= 0], self.weight[unit[unit >= 0]]))
            on = fits & (left[at] > length)
            at, state = at[on], state[on]
        if not found:
            return (np.empty(0, np.int64),) * 4 + (np.empty(0),)
        found.reverse()  # Long pieces are likelier, and a walk tries a node's edges in order.
        start = np.concatenate([f[0] for f in found])
        lengths = np.repeat([f[1] for f in found], [len(f[0]) for f in found])
        target = np.where(left[start] == lengths, end, number[np.minimum(start + lengths, end - 1)])
        return number[start], target, lengths, np.concatenate([f[2] for f in found]), np.concatenate([f[3] for f in found])

    def sample(self, texts: pa.Array, k: int, seeds: list[int]) -> list[list[tuple[np.ndarray, float, float]]]:
        """For each text up to ``k`` different segmentations: ids, log probability and chance of being included.

        Best noisy value first. There are fewer than ``k`` only if the text has no more. The
        inclusion chance is that of reaching the best value left out, as estimators over samples
        without replacement need it. A text's segmentations depend only on itself and its seed.
        """
        words, counts = split_words(texts)
        words = words.dictionary_encode()
        lattice = Lattice(self, words.dictionary)
        numbers = np.split(words.indices.to_numpy().astype(np.int64), np.cumsum(counts)[:-1])
        searches = [Search(lattice, n, seed) if len(n) else None for n, seed in zip(numbers, seeds)]
        for _ in range(k):
            todo = [s for s in searches if s and s.sets]
            if not todo:
                break
            nodes, places, draws = zip(*[s.open() for s in todo])
            sizes = [len(n) for n in nodes]
            offsets = np.cumsum([0] + [len(d) for d in draws[:-1]])
            edges, counts = lattice.walk(np.concatenate(nodes), np.concatenate(places) + np.repeat(offsets, sizes), np.concatenate(draws))
            ends = np.concatenate([[0], np.cumsum(counts)])[np.concatenate([[0], np.cumsum(sizes)])]
            for s, a, b in zip(todo, ends[:-1], ends[1:]):
                s.close(edges[a:b], k)
        nothing = [(np.empty(0, np.int64), 0.0, 1.0)]
        return [[(self.ids(lattice.unit[path]), p, s.inclusion(p)) for path, p in s.found] if s else nothing for s in searches]

    def ids(self, units: np.ndarray) -> np.ndarray:
        """Piece ids of units, characters without a piece being spelled in bytes."""
        spelled = np.nonzero(units < 0)[0]
        if not len(spelled):
            return units
        parts, last = [], 0
        for i in spelled.tolist():
            parts += [units[last:i], self.bytes[list(chr(-1 - units[i]).encode("utf-8", "surrogatepass"))]]
            last = i + 1
        return np.concatenate([*parts, units[last:]])

    def decode(self, lists: pa.ListArray) -> pa.Array:
        """The text of each list of piece ids, as SentencePiece decodes it; null for a null list."""
        ids = lists.flatten().to_numpy(zero_copy_only=False)
        ends = np.cumsum(np.append(0, pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False)))
        if len(ids) and (ids.min() < 0 or ids.max() >= len(self.plain) or not self.plain[ids].all()):
            return self._decode_each(lists)
        at = ids.astype(np.int64)
        at[ends[:-1][np.diff(ends) > 0]] += len(self.plain)
        spelled = self.spelled.take(pa.array(at))
        offsets = np.frombuffer(spelled.buffers()[1], np.int32)[ends] if len(at) else np.zeros(len(ends), np.int32)
        texts = pa.StringArray.from_buffers(len(lists), pa.py_buffer(offsets), spelled.buffers()[2] or pa.py_buffer(b""))
        try:
            texts.validate(full=True)
        except pa.ArrowInvalid:  # Bytes that are no text, which sampled ids never spell.
            return self._decode_each(lists)
        return pc.if_else(lists.is_valid(), texts, None) if lists.null_count else texts

    def _decode_each(self, lists: pa.ListArray) -> pa.Array:
        """The same for any ids, control pieces and broken characters included, but slower."""
        return pa.array([None if i is None else self.model.decode(i) for i in lists.to_pylist()], pa.string())


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The words of all texts, each with the spaces before it, and their number per text.

    A text starts with an extra space, as the model expects. A run of spaces stays with the word
    after it, as both may share a piece. Null and empty texts have no words.
    """
    plain = pc.replace_substring(pc.fill_null(texts, ""), SPACE, " ")
    plain = pc.if_else(pc.equal(plain, ""), "", pc.binary_join_element_wise("", plain, " ")).cast(pa.large_string())
    ends = np.frombuffer(plain.buffers()[1], np.int64)[plain.offset : plain.offset + len(plain) + 1]
    data = np.frombuffer(plain.buffers()[2] or b"", np.uint8)[: ends[-1]]
    space = data == ord(" ")
    begins = space.copy()
    begins[1:] &= ~space[:-1]
    begins[ends[:-1][np.diff(ends) > 0]] = True
    at = np.nonzero(begins)[0]
    offsets = pa.py_buffer(np.append(at, len(data)).astype(np.int64))
    words = pa.LargeStringArray.from_buffers(len(at), offsets, pa.py_buffer(data))
    return words, np.diff(np.searchsorted(at, ends))


def blocks(batch: pa.RecordBatch, max_bytes: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """A batch of ids and whole texts in parts of about ``max_bytes`` bytes of text."""
    sizes = pc.fill_null(pc.binary_length(batch.column(1)), 0).to_numpy().astype(np.int64)
    part = np.cumsum(sizes) // max_bytes
    cuts = [0, *(np.nonzero(np.diff(part))[0] + 1).tolist(), len(part)]
    for a, b in zip(cuts, cuts[1:]):
        if b > a:
            yield batch.slice(a, b - a)


def sample_segmentations(docs: DataFrame, model: bytes, k: int, seed: int = 0, id_col: str = "doc_id", text_col: str = "text", decoded: bool = False) -> DataFrame:
    """Up to ``k`` segmentations of every whole text, one row each.

    Returns the id, ``rank`` from 1, the piece ``ids``, ``log_prob`` and ``inclusion``. The draw
    depends only on ``seed``, the id and the text, so retries and repeated rows give the same. A
    null or empty text has one segmentation without pieces. Other columns are not read. With
    ``decoded``, each row also has the text that its ids decode to, without another pass over them.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        segmenter = _segmenter(shared.value)
        for batch in batches:
            for block in blocks(batch):
                keys = block.column(0).to_pylist()
                found = segmenter.sample(block.column(1), k, [xxhash.xxh64_intdigest(str(key), seed) for key in keys])
                rows = [(key, rank, *s) for key, own in zip(keys, found) for rank, s in enumerate(own, 1)]
                key, rank, ids, log_prob, inclusion = zip(*rows)
                ends = np.cumsum([0] + [len(i) for i in ids])
                lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(ids).astype(np.int32)))
                columns = [pa.array(key, batch.column(0).type), pa.array(rank, pa.int32()), lists, pa.array(log_prob), pa.array(inclusion)]
                sampled = pa.RecordBatch.from_arrays(columns, ["id", "rank", "ids", "log_prob", "inclusion"])
                yield sampled.append_column("decoded", segmenter.decode(lists)) if decoded else sampled

    kind = docs.schema[id_col].dataType.simpleString()
    schema = f"id {kind}, {SEGMENTATIONS}" + ", decoded string" * decoded
    return docs.select(id_col, text_col).mapInArrow(run, schema).withColumnRenamed("id", id_col)


def decode_segmentations(rows: DataFrame, model: bytes, ids_col: str = "ids") -> DataFrame:
    """``rows`` with the ``decoded`` text of their piece ids; null ids give a null text."""
    shared = rows.sparkSession.sparkContext.broadcast(model)
    rows = rows.drop("decoded")
    at = rows.columns.index(ids_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        segmenter = _segmenter(shared.value)
        for batch in batches:
            yield batch.append_column("decoded", segmenter.decode(batch.column(at)))

    return rows.mapInArrow(run, StructType([*rows.schema, StructField("decoded", StringType())]))


_SEGMENTERS: dict[int, Segmenter] = {}


def _segmenter(model: bytes) -> Segmenter:
    """One segmenter per Python worker, so that later tasks find it ready."""
    if hash(model) not in _SEGMENTERS:
        _SEGMENTERS.clear()
        _SEGMENTERS[hash(model)] = Segmenter(model)
    return _SEGMENTERS[hash(model)]


def document_segmentations(spark: SparkSession, tables_dir: str, model_path: str | None = None, k: int = 2) -> DataFrame:
    """Two different segmentations of each of the ``documents``, for training with varied pieces.

    ``decoded_sha256`` is a digest of the text that the ids decode to.
    """
    with open(model_path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL), "rb") as f:
        found = sample_segmentations(spark.read.parquet(f"{tables_dir}/documents.parquet"), f.read(), k, decoded=True)
    return found.withColumn("decoded_sha256", F.sha2("decoded", 256)).drop("decoded")
