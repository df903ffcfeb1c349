"""SentencePiece encoding with sampled segmentations, and decoding.

All ways to cut a text into vocabulary pieces form a lattice. Each piece has a
probability taken from its rank in the vocabulary, so every path has one too.
``sample`` draws the k best paths after adding Gumbel noise, which is sampling
without replacement. The noise is drawn from the top down: the best perturbed path
is walked piece by piece, and at each step one number stands for the best of all
paths that leave there. The search then expands the highest of these numbers, as
A* does, until k distinct segmentations are complete. Only the branches that win
are ever built, and the noise depends on the row's key alone.
"""

from __future__ import annotations

import os
import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sylva.sources.tables import read_table

MODEL_FILE = "piece_bpe_32k.model"
SPACE = "▁"
SAMPLES = 2
#: Text whose lattices are built at once, and pieces that are decoded at once. A lattice takes a few hundred times the memory of its text.
BATCH_BYTES = 1 << 17
#: Parts of a text that no piece crosses: a word with the spaces before it, spaces, a line end, or the space mark itself.
PART = re.compile(f" *[^ \n{SPACE}]+| +|\n|{SPACE}")
_GOLDEN = np.uint64(0x9E3779B97F4A7C15)


class Vocabulary:
    """Pieces of a SentencePiece model, with a weight for each from its rank. Small, and sent to every task."""

    def __init__(self, model_file: str):
        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        ids = range(model.get_piece_size())
        self.bytes = {int(model.id_to_piece(i)[1:-1], 16): i for i in ids if model.is_byte(i)}
        if len(self.bytes) < 256:
            raise ValueError(f"{model_file} has no piece for every byte, so it cannot encode every text")
        usual = [i for i in ids if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
        ranked = sorted(usual, key=lambda i: -model.get_score(i))
        self.pieces = {model.id_to_piece(i): (i, 1 / (rank + 10)) for rank, i in enumerate(ranked)}
        self.longest = max(map(len, self.pieces))
        self.text = [b""] * len(ids)
        for piece, (i, _) in self.pieces.items():
            self.text[i] = piece.replace(SPACE, " ").encode()
        for value, i in self.bytes.items():
            self.text[i] = bytes([value])
        self.byte_piece = np.array([self.bytes[b] for b in range(256)])
        self._index()

    def _index(self) -> None:
        """Hash tables over all pieces and their beginnings; entry 0 stands for neither."""
        self._powers = (np.ones(1, np.uint64), np.ones(1, np.uint64))
        beginnings = {piece[:n] for piece in self.pieces for n in range(1, len(piece) + 1)}
        names = sorted(beginnings)
        weights = [self.pieces.get(b, (-1, 0.0)) for b in names]
        self.entry_piece = np.array([-1, *(w[0] for w in weights)])
        self.entry_weight = np.array([0.0, *(w[1] for w in weights)])
        powers, _ = self.powers(self.longest)
        marks = [scrambled(np.array([ord(c) for c in b], dtype=np.uint64) + np.uint64(1)) for b in names]
        self.entry_hash = np.array([0, *(int((m * powers[: len(m)]).sum(dtype=np.uint64)) for m in marks)], dtype=np.uint64)
        self.tables = []
        left = np.arange(1, len(self.entry_hash))
        while len(left):  # entries that lose their slot to another go to the next table
            multiplier = np.uint64((2 * len(self.tables) + 1) * int(_GOLDEN) % (1 << 64) | 1)
            slots = self.entry_hash[left] * multiplier >> np.uint64(44)
            table = np.zeros(1 << 20, dtype=np.int32)
            table[slots] = left
            self.tables.append((multiplier, table))
            left = left[table[slots] != left]

    def powers(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Powers of the hash base and of its inverse modulo 2**64."""
        if len(self._powers[0]) < n:
            base, inverse = 0x9E3779B97F4A7C15, pow(0x9E3779B97F4A7C15, -1, 1 << 64)
            make = lambda b: np.cumprod(np.concatenate([np.ones(1, np.uint64), np.full(2 * n, b, np.uint64)]))
            self._powers = (make(base), make(inverse))
        return self._powers[0][:n], self._powers[1][:n]

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Entry of each substring hash, 0 for those that begin no piece."""
        out = np.zeros(len(hashes), dtype=np.int64)
        for multiplier, table in self.tables:
            entry = table[hashes * multiplier >> np.uint64(44)]
            np.copyto(out, entry, where=self.entry_hash[entry] == hashes)
        return out

    def decode(self, ids) -> str:
        """Text of a sequence of piece ids."""
        return joined(self.text, ids)


def joined(text: list[bytes], ids) -> str:
    """The ``text`` of each of ``ids`` in a row, without the first space; bytes that are no valid UTF-8 become replacement characters."""
    return b"".join(map(text.__getitem__, ids))[1:].decode("utf-8", "replace")


class Lattices:
    """Lattices of the parts of some texts, as flat arrays of steps with their probabilities.

    The steps that leave node ``n`` have the values ``n + cumulative
    probability``, so one binary search draws a step for many nodes at once.
    Pieces are found by the hashes of all substrings that begin like a piece.
    """

    def __init__(self, vocabulary: Vocabulary, parts: list[str]):
        numbers: dict[str, int] = {}
        which = np.array([numbers.setdefault(p, len(numbers)) for p in parts], dtype=np.int64)
        letters = np.frombuffer("".join(numbers).encode("utf-32-le"), dtype=np.uint32)
        lengths = np.fromiter(map(len, numbers), dtype=np.int64, count=len(numbers))
        ends = np.cumsum(lengths)
        n = len(letters)
        rest = np.repeat(ends, lengths) - np.arange(n)
        marks = np.where(letters == 32, ord(SPACE), np.where(letters == ord(SPACE), 0, letters)).astype(np.uint64)
        powers, inverses = vocabulary.powers(n)
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(scrambled(marks + np.uint64(1)) * powers)])

        found = []
        active = np.arange(n)
        for length in range(1, vocabulary.longest + 1):
            active = active[rest[active] >= length]
            entry = vocabulary.find((sums[active + length] - sums[active]) * inverses[active])
            piece = vocabulary.entry_piece[entry]
            whole = piece >= 0
            if length == 1:  # a letter without a piece is written in bytes
                bare = active[~whole]
                plain = letters[bare] < 128
                written = np.where(plain, vocabulary.byte_piece[np.where(plain, letters[bare], 0)], -letters[bare].astype(np.int64))
                found.append((bare, np.full(len(bare), length), written, np.full(len(bare), 1e-5)))
            found.append((active[whole], np.full(int(whole.sum()), length), piece[whole], vocabulary.entry_weight[entry[whole]]))
            active = active[entry > 0]
            if not len(active):
                break
        source, length, piece, weight = (np.concatenate(x) for x in zip(*found))

        # Nodes are numbered by how many letters remain, so that each level needs only the ones before it.
        by_rest = np.argsort(rest, kind="stable")
        number = np.empty(n, dtype=np.int64)
        number[by_rest] = np.arange(n)
        node = number[source]
        order = np.argsort(node, kind="stable")
        node, length, piece, weight, source = node[order], length[order], piece[order], weight[order], source[order]
        final = rest[source] == length
        target = np.where(final, -1, number[np.minimum(source + length, n - 1)])
        first = np.searchsorted(node, np.arange(n + 1))
        # Logarithms, since the paths through a long word have chances below the smallest number.
        weight = np.log(weight)
        total = np.zeros(n + 1)  # the last entry stands for the end of a part
        levels = np.searchsorted(rest[by_rest], np.arange(1, int(rest.max(initial=0)) + 2))
        for a, b in zip(levels[:-1], levels[1:]):
            if a < b:
                e = slice(first[a], first[b])
                weight[e] += total[target[e]]
                begins = first[a:b] - first[a]
                highest = np.maximum.reduceat(weight[e], begins)
                total[a:b] = highest + np.log(np.add.reduceat(np.exp(weight[e] - highest[node[e] - a]), begins))
        share = np.exp(weight - total[node])
        cumulative = np.cumsum(share)
        cumulative[first[1:] - 1] = np.arange(1, n + 1)
        self.first, self.cumulative, self.target, self.piece, self.share = first, cumulative, target, piece, share
        self.log_share = weight - total[node]
        with np.errstate(divide="ignore"):
            self.log_others = np.where(np.diff(first)[node] > 1, np.log(np.maximum(1 - share, 1e-300)), -np.inf)
        self.node = node
        self.starts = number[(ends - lengths)[which]] if len(which) else which
        self.letters = lengths[which]

    def walk(self, seeds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """One random path through each part: all steps in order, and where each part's steps begin."""
        nodes, active = self.starts, np.arange(len(self.starts))
        taken, length = [], np.zeros(len(nodes), dtype=np.int64)
        while len(active):
            steps = np.searchsorted(self.cumulative, nodes + uniform(seeds[active] + np.uint64(len(taken))), side="right")
            taken.append((active, steps))
            length[active] += 1
            nodes = self.target[steps]
            going = nodes >= 0
            active, nodes = active[going], nodes[going]
        begins = np.concatenate([[0], np.cumsum(length)])
        path = np.empty(begins[-1], dtype=np.int64)
        for level, (who, steps) in enumerate(taken):
            path[begins[who] + level] = steps
        return path, begins


def scrambled(x: np.ndarray) -> np.ndarray:
    """A well-mixed 64-bit number for each input number."""
    x = x * _GOLDEN
    x = (x ^ x >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ x >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return x ^ x >> np.uint64(31)


def uniform(seeds: np.ndarray) -> np.ndarray:
    """Numbers in (0, 1) with 30 bits, a fixed function of the seeds."""
    return ((scrambled(seeds) >> np.uint64(34)).astype(np.float64) + 0.5) / (1 << 30)


def below(location: np.ndarray, bound: float, draws: np.ndarray) -> np.ndarray:
    """Gumbel numbers around ``location`` given that they do not exceed ``bound``."""
    with np.errstate(divide="ignore", over="ignore", invalid="ignore"):
        out = location - np.log(np.exp(location - bound) - np.log(draws))
    return np.where(np.isneginf(location), -np.inf, np.minimum(out, bound))


class _Search:
    """Perturbed A* search over the segmentations of one text."""

    def __init__(self, lattices: Lattices, seed: int, walks: list[tuple[np.ndarray, np.ndarray]]):
        self.lattices, self.walks = lattices, walks
        self.seed = np.uint64(seed)
        self.draws = 0
        self.paths: list[tuple[np.ndarray, np.ndarray, float]] = []  # steps, log-probability before each step, perturbed value
        self.leaving: list[np.ndarray] = []  # best perturbed value among the paths that leave at each step
        self.used: dict[tuple[int, int], list[int]] = {}  # steps already taken where a path was left

    def _draw(self, n: int) -> np.ndarray:
        self.draws += n
        return uniform(scrambled(self.seed + np.arange(self.draws - n, self.draws, dtype=np.uint64)))

    def _keep(self, steps: np.ndarray, value: float, first_open: int) -> None:
        before = np.concatenate([[0.0], np.cumsum(self.lattices.log_share[steps])])
        others = before[:-1] + self.lattices.log_others[steps]
        leaving = np.full(len(steps), -np.inf)
        leaving[first_open:] = below(others[first_open:], value, self._draw(len(steps) - first_open))
        self.paths.append((steps, before, value))
        self.leaving.append(leaving)

    def _branch(self, number: int) -> bool:
        """Build the best path not built yet; false if there is none."""
        best = [float(x.max()) if len(x) else -np.inf for x in self.leaving]
        parent = int(np.argmax(best))
        value = best[parent]
        if value == -np.inf:
            return False
        cumulative, target, share = self.lattices.cumulative, self.lattices.target, self.lattices.share
        steps, before, _ = self.paths[parent]
        at = int(self.leaving[parent].argmax())
        node = self.lattices.node[steps[at]]
        choices = np.arange(self.lattices.first[node], self.lattices.first[node + 1])
        used = self.used.setdefault((parent, at), [int(steps[at])])
        free = choices[~np.isin(choices, used)]
        chances = np.cumsum(share[free])
        step = int(free[min(np.searchsorted(chances, self._draw(1)[0] * chances[-1]), len(free) - 1)])
        used.append(step)
        left = float(share[free].sum() - share[step]) if len(free) > 1 else 0.0
        self.leaving[parent][at] = below(np.array([before[at] + np.log(left)]), value, self._draw(1))[0] if left > 0 else -np.inf
        tail = [step]
        while target[tail[-1]] >= 0:
            tail.append(int(np.searchsorted(cumulative, target[tail[-1]] + self._draw(1)[0], side="right")))
        path, begins = self.walks[number]
        part = int((target[steps[:at]] < 0).sum())
        self._keep(np.concatenate([steps[:at], tail, path[begins[part + 1] :]]), value, at + 1)
        return True

    def run(self, k: int) -> tuple[list[tuple[np.ndarray, float, float]], float]:
        """Up to ``k`` segmentations as ``(steps, log-probability, perturbed value)``, and the best value left out."""
        self._keep(self.walks[0][0], float(-np.log(-np.log(self._draw(1)[0]))), 0)
        for number in range(1, k):
            if not self._branch(number):
                break
        left_out = max((float(x.max()) for x in self.leaving if len(x)), default=-np.inf)
        return [(steps, float(before[-1]), value) for steps, before, value in self.paths], left_out


class Sampler:
    """Samples segmentations in one task."""

    def __init__(self, vocabulary: Vocabulary, samples: int):
        self.vocabulary, self.samples = vocabulary, samples

    def ids(self, pieces: np.ndarray) -> np.ndarray:
        """Piece ids, with the letters that are written in several bytes spelled out."""
        if len(pieces) and pieces.min() < 0:
            known = self.vocabulary.bytes
            pieces = np.array([i for p in pieces.tolist() for i in ([p] if p >= 0 else [known[b] for b in chr(-p).encode()])])
        return pieces.astype(np.int32)

    def sample(self, texts: list[str], keys: np.ndarray) -> list[list[tuple[np.ndarray, float, float]]]:
        """For each text, its segmentations as ``(ids, log-probability, log-probability of being included)``."""
        parts = [PART.findall(" " + t) if t else [] for t in texts]
        ends = np.cumsum([0, *map(len, parts)])
        lattices = Lattices(self.vocabulary, [p for ps in parts for p in ps])
        seeds = scrambled(keys.astype(np.uint64))
        # A walk takes at most one step, and one number, for each letter, so no two parts of a text share a number.
        letters = np.concatenate([[0], np.cumsum(lattices.letters)]).astype(np.uint64)
        words = np.repeat(seeds, np.diff(ends)) + letters[:-1] - np.repeat(letters[ends[:-1]], np.diff(ends))
        walks = [lattices.walk(words + np.uint64(number << 40)) for number in range(self.samples)]
        out = []
        for at in range(len(texts)):
            a, b = ends[at], ends[at + 1]
            own = [(path[begins[a] : begins[b]], begins[a : b + 1] - begins[a]) for path, begins in walks]
            found, left_out = _Search(lattices, int(seeds[at]), own).run(self.samples) if b > a else ([(np.empty(0, np.int64), 0.0, 0.0)], -np.inf)
            rows = []
            for steps, log_p, _ in found:
                over = log_p - left_out
                included = over if over < -30 else float(np.log(-np.expm1(-np.exp(min(over, 700.0)))))
                rows.append((self.ids(lattices.piece[steps]), log_p, included))
            out.append(rows)
        return out


def _pieces_of(batch: pa.RecordBatch):
    """Slices of a batch with at most ``BATCH_BYTES`` of text, or of piece ids, each, or a single row."""
    data = batch.column("data")
    lists = pa.types.is_list(data.type)
    sizes = pc.fill_null(pc.list_value_length(data) if lists else pc.binary_length(data), 0).to_numpy() * (data.type.value_type.bit_width // 8 if lists else 1)
    first = total = 0
    for at, size in enumerate(sizes.tolist()):
        if total and total + size > BATCH_BYTES:
            yield batch.slice(first, at - first)
            first, total = at, 0
        total += size
    if first < len(batch):
        yield batch.slice(first)


def sample_segmentations(docs: DataFrame, model_file: str, id_col: str = "doc_id", text_col: str = "text", samples: int = SAMPLES) -> DataFrame:
    """Distinct sampled segmentations of each text, best perturbed one first.

    Returns ``id, sample, pieces, log_probability, log_inclusion``: piece ids, the
    logarithm of the segmentation's probability, and that of its chance to be
    among the samples given the best one left out. Texts with fewer
    segmentations give fewer rows. Null and empty texts give one row without
    pieces. Rows that repeat an id and text repeat its samples; other columns are
    ignored.
    """
    known = docs.sparkSession.sparkContext.broadcast(Vocabulary(model_file))

    def run(batches):
        sampler = Sampler(known.value, samples)
        for batch in batches:
            for part in _pieces_of(batch):
                texts = [v or "" for v in part.column("data").to_pylist()]
                rows = [(at, k, *row) for at, found in enumerate(sampler.sample(texts, part.column("key").to_numpy())) for k, row in enumerate(found)]
                at, number, pieces, log_p, included = zip(*rows)
                lengths = np.cumsum([0, *map(len, pieces)]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [part.column("id").take(pa.array(at)), pa.array(number, pa.int32()), pa.ListArray.from_arrays(pa.array(lengths), pa.array(np.concatenate(pieces).astype(np.int32))), pa.array(log_p), pa.array(included)],
                    names=["id", "sample", "pieces", "log_probability", "log_inclusion"],
                )

    rows = docs.select(F.col(id_col).alias("id"), F.xxhash64(F.col(id_col)).alias("key"), F.col(text_col).alias("data"))
    return rows.mapInArrow(run, f"id {rows.schema['id'].dataType.simpleString()}, sample int, pieces array<int>, log_probability double, log_inclusion double")


def decode_pieces(encoded: DataFrame, model_file: str, id_col: str = "id", pieces_col: str = "pieces") -> DataFrame:
    """Texts of encoded rows, as ``id, text``. Null or empty piece lists give an empty text."""
    # The tables for finding pieces are not needed here.
    known = encoded.sparkSession.sparkContext.broadcast(Vocabulary(model_file).text)

    def run(batches):
        for batch in batches:
            for part in _pieces_of(batch):
                texts = [joined(known.value, v or []) for v in part.column("data").to_pylist()]
                yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(texts, pa.string())], names=["id", "text"])

    rows = encoded.select(F.col(id_col).alias("id"), F.col(pieces_col).alias("data"))
    return rows.mapInArrow(run, f"id {rows.schema['id'].dataType.simpleString()}, text string")


def default_model() -> str:
    """The 32,000-piece model in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)


def document_segmentations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two sampled segmentations of every document, each with whether it decodes to the document's text."""
    checksum = F.xxhash64(F.coalesce("text", F.lit("")))
    docs = read_table(spark, data_dir, "documents").select(F.struct("doc_id", checksum.alias("checksum")).alias("doc"), "text")
    sampled = sample_segmentations(docs, default_model(), "doc").select(F.struct("*").alias("row"), "pieces")
    decoded = decode_pieces(sampled, default_model(), "row").withColumn("decodes", F.xxhash64("text") == F.col("id.id.checksum"))
    return decoded.select("id.id.doc_id", *[f"id.{c}" for c in ("sample", "pieces", "log_probability", "log_inclusion")], "decodes")
