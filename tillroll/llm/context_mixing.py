"""Scoring texts by logistic mixing of hashed-context bit predictors.

Words are put into classes of about equal weight, ordered by their endings,
and a class is coded as a few binary decisions. Several predictors, each with
its own hashed context of the words before, and one that has only seen this
document, give a logit for every decision. A weight set chosen by the
decision's depth and by how much of the document has been seen mixes them. The
sets are learned on training documents whose words the predictors have not yet
counted, and are refined online along each document. Within
its class a frequent word costs what its frequency says; any other word is
either one that training has, weighed by its count, or spelled from its end
by a byte model. A class is a range of endings, so the byte model also says
how likely it is to spell a word of that class, and the class is not paid for
twice. All counts come from every training document.
"""

from __future__ import annotations

import math
from bisect import bisect_right
from collections import Counter
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.quality import held_out
from tillroll.llm.texts import id_and_bytes, slices
from tillroll.session import stored

#: Closes every document; no word holds white space.
END = b"\n"
#: At most this many frequent words are known to every task; the others are joined.
FREQUENT_WORDS = 1 << 17
CLASS_BITS = 7
CLASSES = 1 << CLASS_BITS
CONTEXTS = 3
CONTEXT_BITS = 13
SPELLING_BITS = 14
SPELLING_COUNTS = ((1 << SPELLING_BITS) + 256) * 256
#: Words that one task counts before it passes its counts on.
COUNTED_WORDS = 1_000_000
#: After so many words a document's weights and own counts are brought up to date.
WORDS_AT_ONCE = 16
#: Weight sets by the words seen: none, then from 1, 2, 4, ... times WORDS_AT_ONCE.
STAGES = 8
#: One training document in this many teaches the weights before its words are counted.
WEIGHT_FOLDS = 9
#: What weights are drawn to where there is little to learn from.
FIRST_WEIGHT = 0.3
NEWTON_STEPS = 5
RATE = 5e-4
SMOOTHING = 0.1
HASH = np.uint32(0x9E3779B1)
SHIFTS = np.arange(CLASS_BITS, 0, -1)
FIRST_NODES = 1 << np.arange(CLASS_BITS)
SPACE = 32


def _hashed(values: np.ndarray, bits: int) -> np.ndarray:
    return (values * HASH >> np.uint32(32 - bits)).astype(np.int64)


def _node_bounds() -> np.ndarray:
    """First class, first class of the upper half, and last class + 1 below every node."""
    nodes = np.arange(CLASSES)
    depth = np.log2(np.maximum(nodes, 1)).astype(np.int64)
    width = CLASSES >> depth
    low = (nodes - (1 << depth)) * width
    return np.stack([low, low + width // 2, low + width]).clip(0)


NODE_BOUNDS = _node_bounds()


def _node_logits(leaves: np.ndarray, prior: float) -> np.ndarray:
    """Per row of class counts, the logit of a one at every node of the class tree."""
    below = np.zeros((len(leaves), CLASSES + 1))
    np.cumsum(leaves, axis=1, out=below[:, 1:])
    low, middle, high = NODE_BOUNDS
    return np.log((below[:, high] - below[:, middle] + prior) / (below[:, middle] - below[:, low] + prior)).astype(np.float32)


def _spelling(words: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashed contexts of up to three bytes, the last of them, and the next byte, reading all words from the end."""
    text = np.frombuffer(b" " + b" ".join(words)[::-1] + b" ", np.uint8).astype(np.uint32)
    one, context = text[:-1], text[:-1].copy()
    back = one
    for i in (1, 2):
        back = np.where(back == SPACE, SPACE, np.concatenate([np.full(i, SPACE, np.uint32), one[:-i]]))
        context |= back << np.uint32(8 * i)
    return _hashed(context, SPELLING_BITS), one.astype(np.int64), text[1:].astype(np.int64)


def spelling_counts(words: list[bytes]) -> np.ndarray:
    """Counts of bytes after each hashed context, then after each single byte."""
    context, before, byte = _spelling(words)
    rows = np.concatenate([context, before + (1 << SPELLING_BITS)])
    return np.bincount(rows * 256 + np.tile(byte, 2), minlength=SPELLING_COUNTS)


@dataclass
class Spelling:
    """A byte model: three bytes back, then one, then none, each as far as it has been seen."""

    long: np.ndarray
    rest: np.ndarray
    short: np.ndarray

    @classmethod
    def from_counts(cls, counts: np.ndarray) -> Spelling:
        """``counts`` holds a row of bytes for every hashed context, then for every single byte."""
        by_row = counts.reshape(-1, 256).astype(np.float32)
        # What a context has not seen is as likely as it has brought new bytes.
        novel = np.maximum((by_row > 0).sum(axis=1, keepdims=True), 1).astype(np.float32)
        share, rest = by_row / (by_row.sum(axis=1, keepdims=True) + novel), novel / (by_row.sum(axis=1, keepdims=True) + novel)
        common = by_row[-256:].sum(axis=0) + 0.05
        short = share[-256:] + rest[-256:] * common / common.sum()
        return cls(share[:-256].ravel(), rest[:-256].ravel(), short.ravel())

    def log10(self, words: list[bytes]) -> list[float]:
        """The log10 probability of each word's bytes and its end."""
        if not words:
            return []
        context, before, byte = _spelling(words)
        chance = self.long[context * 256 + byte] + self.rest[context] * self.short[before * 256 + byte]
        ends = np.flatnonzero(byte == SPACE)
        return np.add.reduceat(np.log10(chance).astype(float), np.append(0, ends[:-1] + 1))[::-1].tolist()

    def below(self, ending: bytes) -> float:
        """The chance that a spelled word, read from its end, sorts before ``ending``."""
        context, before, byte = _spelling([ending[::-1]])
        total, reached = 0.0, 1.0
        for row, last, current in zip(context.tolist(), before.tolist(), byte.tolist(), strict=True):
            chance = self.long[row * 256 : row * 256 + 256] + self.rest[row] * self.short[last * 256 : last * 256 + 256]
            if current == SPACE:
                break
            # The end of a word sorts before every byte.
            total += reached * (float(chance[:current].sum()) + (float(chance[SPACE]) if current < SPACE else 0.0))
            reached *= float(chance[current])
        return total


@dataclass
class Vocabulary:
    """Frequent words with their counts, and where each class of endings begins."""

    words: list[bytes]
    counts: np.ndarray

    def __post_init__(self) -> None:
        self.place = {word: i for i, word in enumerate(self.words)}
        by_ending = sorted(range(len(self.words)), key=lambda i: self.words[i][::-1])
        total = np.cumsum(self.counts[by_ending])
        self.classes = np.zeros(len(self.words) + 1, np.int64)
        self.classes[by_ending] = (total - 1) * CLASSES // max(1, total[-1]) if len(total) else 0
        self.bounds = [(self.words[i][::-1], int(self.classes[i])) for i in by_ending]
        self.bounds = [x for x, before in zip(self.bounds, [("", -1), *self.bounds], strict=False) if x[1] != before[1]]
        self.starts = [x for x, _ in self.bounds]
        self.bound_classes = np.array([x for _, x in self.bounds] or [0])

    def read(self, text: bytes) -> tuple[list[bytes], np.ndarray, np.ndarray, np.ndarray]:
        """Tokens of a text, their places (-1 if rare), classes, and CONTEXTS rows of contexts."""
        words = [*text.lower().split(), END]
        places = np.fromiter(map(self.place.get, words, repeat(-1)), np.int64, len(words))
        classes = self.classes[places]
        rare = np.flatnonzero(places < 0)
        found = [bisect_right(self.starts, words[i][::-1]) for i in rare.tolist()]
        classes[rare] = self.bound_classes[np.maximum(np.array(found, np.int64) - 1, 0)]
        joined = np.frombuffer(b"   " + b" ".join(words), np.uint8).astype(np.uint32)
        ends = np.flatnonzero(joined == SPACE)[2:]
        last = np.concatenate([np.full(2, SPACE, np.uint32), joined[ends - 1]])
        two = last[2:] | joined[ends - 2] << np.uint32(8)
        three = last[2:] | last[1:-1] << np.uint32(8) | last[:-2] << np.uint32(16)
        before = np.append(0, places[:-1] + 2).astype(np.uint32)
        rows = np.stack([_hashed(x, CONTEXT_BITS) for x in (two, three, before)])
        return words, places, classes, rows


def _context_logits(contexts: np.ndarray) -> np.ndarray:
    return np.stack([_node_logits(x, 0.4) for x in contexts.reshape(CONTEXTS, -1, CLASSES)]).ravel()


def _decisions(table: np.ndarray, documents: list[tuple[np.ndarray, np.ndarray]]):
    """Walks along all documents (classes and contexts), longest first, WORDS_AT_ONCE words at a time.

    Gives the stage, and for every document that still has words the logits
    (predictor, document, word, depth), the bits, and which words there are.
    """
    lengths = np.array([len(x) for x, _ in documents])
    starts = np.cumsum(lengths) - lengths
    classes = np.concatenate([x for x, _ in documents])
    rows = (np.concatenate([x for _, x in documents], axis=1) + (np.arange(CONTEXTS) << CONTEXT_BITS)[:, None]) * CLASSES
    seen = np.zeros((len(documents), CLASSES))
    for block, first in enumerate(range(0, int(lengths[0]), WORDS_AT_ONCE)):
        left = int(np.searchsorted(-lengths, -first))
        word = first + np.arange(WORDS_AT_ONCE)
        there = word < lengths[:left, None]
        place = np.minimum(starts[:left, None] + word, len(classes) - 1)
        own = classes[place]
        nodes = (own[..., None] >> SHIFTS) + FIRST_NODES
        bits = ((own[..., None] >> (SHIFTS - 1)) & 1).astype(np.float32)
        logits = np.empty((CONTEXTS + 1, *nodes.shape), np.float32)
        table.take(rows[:, place, None] + nodes, out=logits[:-1], mode="clip")
        document = np.arange(left)[:, None] * CLASSES
        _node_logits(seen[:left], 0.3).take(document[..., None] + nodes, out=logits[-1], mode="clip")
        yield min(block.bit_length(), STAGES - 1), logits, bits, there
        seen[:left] += np.bincount((document + own)[there], minlength=left * CLASSES).reshape(left, CLASSES)


def _fitted_weights(table: np.ndarray, documents: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """Per stage and depth, how sharply the documents set the best weights, and that times the weights."""
    size = CONTEXTS + 1
    found: list[list] = [[] for _ in range(STAGES)]
    for stage, logits, bits, there in _decisions(table, documents):
        found[stage].append((logits[:, there], bits[there]))
    out = np.zeros((STAGES, CLASS_BITS, size, size + 1))
    for stage, parts in enumerate(found):
        if not parts:
            continue
        inputs = np.concatenate([x for x, _ in parts], axis=1).transpose(2, 0, 1).astype(float)
        bits = np.concatenate([x for _, x in parts]).T
        weights = np.full((CLASS_BITS, size), FIRST_WEIGHT)
        for _ in range(NEWTON_STEPS):
            chance = 1 / (1 + np.exp(-np.clip(np.einsum("dpn,dp->dn", inputs, weights), -30, 30)))
            sharpness = (inputs * (chance * (1 - chance))[:, None]) @ inputs.transpose(0, 2, 1)
            slope = np.einsum("dpn,dn->dp", inputs, bits - chance) - (weights - FIRST_WEIGHT)
            weights = weights + np.linalg.solve(sharpness + np.eye(size), slope[..., None])[..., 0]
        out[stage, ..., :size] = sharpness
        out[stage, ..., size] = np.einsum("dpq,dq->dp", sharpness, weights)
    return out


def _joint_weights(fitted: np.ndarray) -> np.ndarray:
    """The weights (stage, predictor, 1, 1, depth) that summed fits agree on."""
    size = CONTEXTS + 1
    weights = np.linalg.solve(fitted[..., :size] + np.eye(size), fitted[..., size:] + FIRST_WEIGHT)[..., 0]
    return weights.transpose(0, 2, 1)[:, :, None, None].astype(np.float32)


def _longest_first(documents: list[tuple[np.ndarray, np.ndarray]]) -> list[int]:
    return sorted(range(len(documents)), key=lambda i: -len(documents[i][0]))


@dataclass
class MixingModel:
    """Everything a document's log10 probability is computed from."""

    vocabulary: Vocabulary
    logits: np.ndarray
    within: np.ndarray
    rare: np.ndarray
    spelling: Spelling
    rare_mass: np.ndarray
    spelled_share: np.ndarray
    weights: np.ndarray

    @classmethod
    def from_counts(cls, vocabulary: Vocabulary, contexts: np.ndarray, spelled: np.ndarray, weights: np.ndarray) -> MixingModel:
        leaves = contexts.reshape(CONTEXTS, -1, CLASSES)
        total = leaves[0].sum(axis=0).astype(float)
        known = np.bincount(vocabulary.classes[:-1], vocabulary.counts, CLASSES)
        rare = np.maximum(total - known, 0) + 1
        within = np.log10(vocabulary.counts / (known + rare)[vocabulary.classes[:-1]])
        spelling = Spelling.from_counts(spelled)
        edges = [0.0, *(spelling.below(start) for start in vocabulary.starts[1:]), 1.0]
        spelled_share = np.ones(CLASSES)
        spelled_share[[i for _, i in vocabulary.bounds] or [0]] = np.maximum(np.diff(edges), 1e-12)
        return cls(vocabulary, _context_logits(contexts), within, np.log10(rare / (known + rare)), spelling, np.log10(rare), np.log10(spelled_share), weights)

    def new_words(self, words: list[bytes], classes: np.ndarray) -> tuple[np.ndarray, float]:
        """How many training tokens the spelling of each rare word is worth in its class, and the log10 chance of one such token each."""
        mass = self.rare_mass[classes]
        return np.array(self.spelling.log10(words)) + mass - self.spelled_share[classes], -float(mass.sum())

    def within_classes(self, places: np.ndarray, classes: np.ndarray) -> float:
        """The log10 probability of a document's tokens given their classes, of a rare one that it is some rare word."""
        frequent = places >= 0
        return float(self.within[places[frequent]].sum() + self.rare[classes[~frequent]].sum())

    def of_classes(self, documents: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
        """The log10 probability of each document's classes, from these and their contexts."""
        order = _longest_first(documents)
        refined = np.zeros((CONTEXTS + 1, len(order), 1, CLASS_BITS), np.float32)
        loss = np.zeros(len(order))
        for stage, logits, bits, there in _decisions(self.logits, [documents[i] for i in order]):
            left = len(there)
            mixed = (logits * (self.weights[stage] + refined[:, :left])).sum(axis=0)
            small = np.exp(-np.abs(mixed))
            loss[:left] += ((np.log1p(small) + np.maximum(mixed, 0) - bits * mixed) * there[..., None]).sum(axis=(1, 2), dtype=np.float64)
            error = (bits - np.where(mixed > 0, 1, small) / (1 + small)) * there[..., None]
            refined[:, :left] += RATE * (logits * error).sum(axis=2, keepdims=True)
        out = np.empty(len(order))
        out[order] = -loss / math.log(10)
        return out


def repeats(words: list[bytes]) -> tuple[Counter, float]:
    """The distinct rare words of a document, and the log10 chance of what repeats when.

    The chance that the next one repeats an earlier one follows how often that
    has happened so far; the earlier one is then drawn from those before it.
    """
    seen = Counter(words)
    if len(seen) == len(words):
        return seen, (math.lgamma(len(words) + 0.5) - math.lgamma(0.5) - math.lgamma(len(words) + 1)) / math.log(10)
    seen.clear()
    again, chance = 0, 1.0
    score = 0.0
    for before, word in enumerate(words):
        times = seen[word]
        chance *= (again + 0.5) / (before + 1) * times / before if times else (before - again + 0.5) / (before + 1)
        again += times > 0
        seen[word] = times + 1
        if chance < 1e-200:
            score, chance = score + math.log10(chance), 1.0
    return seen, score + math.log10(chance)


def _count_words(batches):
    def rows():
        return pa.RecordBatch.from_arrays([pa.array(list(counts), pa.binary()), pa.array(list(counts.values()), pa.int64())], ["word", "n"])

    counts: Counter = Counter()
    for _, texts in slices(batches):
        for text in texts:
            counts.update(text.lower().split())
        counts[END] += len(texts)
        if len(counts) > COUNTED_WORDS:
            yield rows()
            counts = Counter()
    if counts:
        yield rows()


def _summed(rows: DataFrame, size: int) -> np.ndarray:
    """Adds up equally long tables of counts that tasks hand over in numbered parts."""

    def add(batches):
        parts: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, counts in zip(batch["part"].to_pylist(), batch["counts"], strict=True):
                own = np.frombuffer(counts.as_py(), np.uint32).astype(np.uint64)
                parts[part] = parts[part] + own if part in parts else own
        if parts:
            yield pa.RecordBatch.from_pydict({"part": pa.array(list(parts), pa.int32()), "counts": [x.tobytes() for x in parts.values()]})

    out = np.zeros(size, np.uint32)
    for part, counts in rows.repartition("part").mapInArrow(add, "part int, counts binary").toLocalIterator():
        own = np.frombuffer(counts, np.uint64)  # smoothed logits need no larger counts
        out[part * len(own) : (part + 1) * len(own)] = np.minimum(own, np.iinfo(np.uint32).max)
    return out


def _parts(counts: np.ndarray, number: int = 64):
    rows = [(i, x.astype(np.uint32).tobytes()) for i, x in enumerate(np.split(counts, number)) if x.any()]
    if rows:
        yield pa.RecordBatch.from_arrays([pa.array([i for i, _ in rows], pa.int32()), pa.array([x for _, x in rows])], ["part", "counts"])


def learn_mixing(training: DataFrame, counts: DataFrame) -> MixingModel:
    """Fit on documents (``doc_id``, ``text`` as bytes) and their word ``counts``."""
    context = training.sparkSession.sparkContext
    # Words seen once stand for those not seen at all, so they are never frequent.
    steps = [1 << i for i in range(1, 48)]
    sizes = counts.agg(*(F.count_if(F.col("n") >= x) for x in steps)).first()
    least = next(x for x, size in zip(steps, sizes, strict=True) if size <= FREQUENT_WORDS)
    frequent = counts.where(F.col("n") >= least).toArrow().sort_by([("n", "descending"), ("word", "ascending")])
    vocabulary = Vocabulary(frequent["word"].to_pylist(), frequent["n"].to_numpy())
    shared = context.broadcast(vocabulary)

    def count_contexts(batches):
        size = CLASSES << CONTEXT_BITS
        found = np.zeros((CONTEXTS, size), np.int64)
        for _, texts in slices(batches, 1 << 23):
            read = [shared.value.read(text)[2:] for text in texts]
            classes, rows = np.concatenate([x for x, _ in read]), np.concatenate([x for _, x in read], axis=1)
            for i in range(CONTEXTS):
                found[i] += np.bincount(rows[i] * CLASSES + classes, minlength=size)
        yield from _parts(found.ravel())

    def fit_weights(batches):
        found = 0
        for _, texts in slices(batches):
            read = [shared.value.read(text)[2:] for text in texts]
            found = found + _fitted_weights(others.value, [read[i] for i in _longest_first(read)])
        if isinstance(found, np.ndarray):
            yield pa.RecordBatch.from_pydict({"fitted": [found.tobytes()]})

    def count_spelling(batches):
        found = np.zeros(SPELLING_COUNTS, np.int64)
        for batch in batches:
            if len(batch):
                found += spelling_counts(batch["word"].to_pylist())
        yield from _parts(found)

    schema = "part int, counts binary"
    # Predictors that have counted a document look better on it than they are, so it teaches the weights first.
    teaches = F.pmod(F.xxhash64(F.lit("weights"), F.coalesce("doc_id", F.lit(0))), F.lit(WEIGHT_FOLDS)) == 0
    contexts = _summed(training.where(~teaches).mapInArrow(count_contexts, schema), CONTEXTS * CLASSES << CONTEXT_BITS)
    others = context.broadcast(_context_logits(contexts))
    fitted = np.zeros((STAGES, CLASS_BITS, CONTEXTS + 1, CONTEXTS + 2))
    for (part,) in training.where(teaches).mapInArrow(fit_weights, "fitted binary").toLocalIterator():
        fitted += np.frombuffer(part).reshape(fitted.shape)
    others.destroy()
    rest = _summed(training.where(teaches).mapInArrow(count_contexts, schema), CONTEXTS * CLASSES << CONTEXT_BITS)
    contexts = np.minimum(contexts.astype(np.uint64) + rest, np.iinfo(np.uint32).max).astype(np.uint32)
    shared.destroy()
    spelled = _summed(counts.select("word").mapInArrow(count_spelling, schema), SPELLING_COUNTS)
    return MixingModel.from_counts(vocabulary, contexts, spelled, _joint_weights(fitted))


def score_documents(docs: DataFrame, folds: int = 10) -> DataFrame:
    """Log10 probabilities of every document under the mixing model and a unigram base.

    Learns from the rows outside the held-out fold. Gives ``doc_id``,
    ``held_out``, ``n_tokens`` (words and one end), ``n_known`` (tokens that
    training has), ``train_tokens``, ``base_score``, ``score`` and
    ``bits_per_byte`` of the text. Null and empty texts have the end alone. An
    empty table gives an empty result.
    """
    texts = id_and_bytes(docs)
    training = texts.where(~held_out(F.col("doc_id"), folds))
    counts = stored(training.mapInArrow(_count_words, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n")), "word-counts")
    total, n_distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    learned = learn_mixing(training, counts)
    # A rare word is as often new as the training documents' rare words stood there once.
    new = (counts.where("n = 1").count() + 1) / (total - int(learned.vocabulary.counts.sum()) + 2)
    model = docs.sparkSession.sparkContext.broadcast(learned)
    del learned

    def read_and_score(batches):
        vocabulary = model.value.vocabulary
        logs = np.log10(vocabulary.counts + SMOOTHING)
        names = ["doc_id", "n_tokens", "n_frequent", "logs", "score", "n_bytes", "rare"]
        types = [pa.int64(), pa.int64(), pa.int64(), pa.float64(), pa.float64(), pa.int64(), pa.list_(pa.struct([("word", pa.binary()), ("times", pa.int64()), ("spelled", pa.float64())]))]
        for ids, documents in slices(batches):
            rows = []
            read = [vocabulary.read(text) for text in documents]
            mixed = model.value.of_classes([x[2:] for x in read]).tolist()
            for doc_id, text, (words, places, classes, _), of_classes in zip(ids, documents, read, mixed, strict=True):
                frequent = places[places >= 0]
                rare = [words[i] for i in np.flatnonzero(places < 0).tolist()]
                distinct, repeated = repeats(rare)
                own = dict(zip(rare, classes[places < 0].tolist(), strict=True))
                spelled, drawn = model.value.new_words(list(own), np.array(list(own.values()), np.int64))
                rare = list(zip(own, map(distinct.__getitem__, own), spelled.tolist(), strict=True))
                scored = of_classes + model.value.within_classes(places, classes) + repeated + drawn
                rows.append((doc_id, len(words), len(frequent), logs[frequent].sum(), scored, len(text), rare))
            yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows, strict=True), types, strict=True)], names)

    scored = stored(
        texts.mapInArrow(read_and_score, "doc_id long, n_tokens long, n_frequent long, logs double, score double, n_bytes long, rare array<struct<word: binary, times: long, spelled: double>>")
        .withColumn("row", F.monotonically_increasing_id()),
        "scored",
    )
    # Adding logs keeps the spelling of very long words, whose chance is below any double.
    word_score = F.when(F.col("n").isNull(), F.col("spelled") + math.log10(new)).otherwise(F.log10((1 - new) * F.col("n") + new * F.pow(F.lit(10.0), "spelled")))
    found = scored.select("row", F.inline("rare")).join(counts, "word", "left").groupBy("row").agg(
        F.sum(F.when(F.col("n").isNull(), 0).otherwise(F.col("times"))).alias("n_rare"),
        F.sum(F.col("times") * F.log10(F.coalesce("n", F.lit(0)) + SMOOTHING)).alias("rare_logs"),
        F.sum(word_score).alias("rare_score"),
    )
    known = F.col("n_frequent") + F.coalesce("n_rare", F.lit(0))
    base = F.col("logs") + F.coalesce("rare_logs", F.lit(0.0)) - F.col("n_tokens") * math.log10(total + SMOOTHING * (n_distinct + 1))
    score = F.col("score") + F.coalesce("rare_score", F.lit(0.0))
    return scored.join(found, "row", "left").select(
        "doc_id",
        held_out(F.col("doc_id"), folds).alias("held_out"),
        "n_tokens",
        known.alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        base.alias("base_score"),
        score.alias("score"),
        (-score * math.log2(10) / F.greatest("n_bytes", F.lit(1))).alias("bits_per_byte"),
    )
