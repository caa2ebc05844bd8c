"""Language-model scores by logistic mixing of hashed-context bit predictors.

A text is its words in lower case, joined by one space and closed by an end mark.
Every byte is a path of bits (frequent bytes have short ones). Several contexts
(the last 2 to 6 bytes, and the word so far) each predict the next bit from how
often it was 0 or 1 in the training texts; their log-odds are added with weights
that depend on how well the long contexts are known, and a last table corrects
what the sum gets wrong. Weights and corrections are learned online from all training
texts: each task that counts bits also predicts every text from what it counted before,
and the tasks' results are averaged.

Beside it stands a word model: how often each word occurs in the training texts.
Frequent words go to all tasks in a table of fixed size, and rare ones are joined.
"""

from __future__ import annotations

from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidepool.llm.text_arrays import mix, split_words, text_chunks, utf8
from tidepool.session import new_work_dir
from tidepool.sources.tables import materialize

SLOTS = 1 << 20  # counters of each context
ORDERS = (2, 3, 4, 5, 6)
CONTEXTS = len(ORDERS) + 1
_END = 10  # closes a text; a word can't hold it
_CHUNK = 1 << 15  # bytes at a time; what is worked on then stays in a core's cache
_READ = 1 << 21  # bytes of text taken from a batch at a time
_LEAD = 64  # bytes before a piece of a long text that its contexts are built from
_FREQUENT = 1 << 20  # words in the table that all tasks have
_GATES = 64
_SCORES = ("n_tokens", "n_known", "train_tokens", "base_score", "score")
_STEPS = 33  # of the table of corrections
_WEIGHT = 0.4  # of a context that nothing was learned about


def byte_stream(column) -> tuple[np.ndarray, np.ndarray]:
    """All texts in normal form, and the offset at which each begins."""
    data, offsets = utf8(column)
    texts = [b" ".join(data[a:b].tobytes().lower().split()) for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist())]
    stream = np.frombuffer(b"\n".join([*texts, b""]), np.uint8)
    return stream, np.cumsum([0] + [len(t) + 1 for t in texts])


def bit_paths(counts: np.ndarray) -> dict:
    """Huffman paths of the 256 bytes: for each byte a run of tree nodes and the bits taken there.

    Two levels of the tree share a block of counters, so that half as many places of the table are read. A step holds the
    hash of its block in the upper 18 bits, the bit taken in the third last one and the counter's place in the last two.
    """
    heap = [(int(n) + 1, k, k) for k, n in enumerate(counts)]
    heapify(heap)
    above, node = {}, 256
    while len(heap) > 1:
        (a, _, x), (b, _, y) = heappop(heap), heappop(heap)
        above[x], above[y] = (node, 0), (node, 1)
        heappush(heap, (a + b, node, node))
        node += 1
    paths = []
    for k in range(256):
        path = []
        while k in above:
            path.append(above[k])
            k = above[k][0]
        paths.append(path[::-1])
    size = np.array([len(p) for p in paths])
    blocks = np.array([p[k - k % 2][0] for p in paths for k in range(len(p))], np.uint64)
    bits = np.array([b for p in paths for _, b in p], np.uint32)
    places = [0 if k % 2 == 0 else 1 + p[k - 1][1] for p in paths for k in range(len(p))]
    return {"size": size, "start": np.cumsum(size) - size,
            "step": (mix(blocks) >> np.uint64(46) << np.uint64(14)).astype(np.uint32) | np.array(places, np.uint32) | bits << np.uint32(2)}


def _contexts(stream: np.ndarray) -> list[np.ndarray]:
    """A 32-bit hash of each context before every byte; nothing before a text's begin counts."""
    found, recent = [], np.zeros(len(stream), np.uint64)
    last = before = np.full(len(stream), _END, np.uint8)
    for k in range(1, max(ORDERS) + 1):
        at = np.full(len(stream), _END, np.uint8)
        at[k:] = stream[:-k]
        if k == 1:
            before = at
        else:
            at[last == _END] = _END
        last = at
        recent = recent | at.astype(np.uint64) << np.uint64(8 * k - 8)
        if k in ORDERS:
            found.append(recent + np.uint64(k << 56))
    # The word so far: a sum over its bytes, each hashed with its place in the word.
    gap = (before == 32) | (before == _END)
    begin = np.maximum.accumulate(np.where(gap, np.arange(len(stream)), 0))
    place = np.minimum(np.arange(len(stream)) - begin, 63).astype(np.uint64)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(stream + (place << np.uint64(8)) + np.uint64(1)))])
    found.append(sums[:-1] - sums[begin])
    return [(mix(c) >> np.uint64(32)).astype(np.uint32) for c in found]


def _events(stream: np.ndarray, paths: dict, lead: int = 0) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """For every bit of the stream after ``lead``: where its byte's bits begin, its value, and its counter's slot in each context."""
    contexts = [c[lead:] & ~np.uint32((1 << 14) - 1) for c in _contexts(stream)]
    size = paths["size"][stream[lead:]]
    begins = np.cumsum(size) - size
    step = np.arange(begins[-1] + size[-1] if len(size) else 0) - np.repeat(begins - paths["start"][stream[lead:]], size)
    step = np.take(paths["step"], step, mode="clip")
    place, slots = step & np.uint32(3), []
    for c in contexts:
        slot = np.repeat(c, size)
        slot += step
        slot >>= np.uint32(14)
        slot <<= np.uint32(2)
        slot |= place
        slots.append(slot)
    return begins, (step >> np.uint32(2)) & np.uint32(1), slots


def _count_bytes(batches):
    """Map task: how often each byte occurs in the normal form of its texts, but for joined white space."""
    total = np.zeros(256, np.int64)
    for chunk in text_chunks(batches, "text", _READ):
        total += np.bincount(utf8(chunk["text"])[0], minlength=256)
        total[_END] += chunk.num_rows
    yield pa.RecordBatch.from_arrays([pa.array(range(256), pa.int32()), pa.array(total)], ["byte", "n"])


def _known_odds(counts: np.ndarray) -> np.ndarray:
    """Log-odds of counters, given as zeros and ones in turn; the last two bits tell how often one was seen, so that one read gives both."""
    zeros, ones = counts[::2].astype(np.float32), counts[1::2].astype(np.float32)
    odds = np.log((ones + np.float32(0.1)) / (zeros + np.float32(0.1)))
    seen = np.minimum(3, np.log2(1 + ones + zeros) / np.float32(1.5)).astype(np.uint32)
    return (odds.view(np.uint32) & ~np.uint32(3) | seen).view(np.float32)


def _count_bits(paths: dict, parts: int):
    """Map task: zeros and ones of all counters, cut into parts, and as one more part what the mixer learned.

    The odds that the mixer learns with are those of the texts before, and are renewed whenever half as much text again
    was counted. Of equal texts in a task, it learns from the first only: the counts know the others.
    """

    def run(batches):
        totals, one = np.zeros((CONTEXTS, SLOTS * 2), np.uint32), np.uint32(1)
        model, mixer, had = {"odds": np.zeros((CONTEXTS, SLOTS), np.float32)}, new_mixer(), set()
        counted = renewed = 0
        for chunk in text_chunks(batches, "text", _READ):
            stream, begins = byte_stream(chunk["text"])
            fresh = np.zeros(len(begins) - 1, bool)
            for k, (a, b) in enumerate(zip(begins[:-1].tolist(), begins[1:].tolist())):
                key = hash(stream[a:b].tobytes())
                fresh[k] = b - a > 1 and key not in had
                had.add(key)
            for a, b, lead in _pieces(begins):
                at, bit, slots = _events(stream[a - lead:b], paths, lead)
                if counted > 1.5 * renewed:
                    for k in range(CONTEXTS):
                        model["odds"][k] = _known_odds(totals[k])
                    renewed = counted
                first, end = np.searchsorted(begins, a, "right") - 1, np.searchsorted(begins, b)
                if fresh[first:end].any():
                    x, gate = _inputs(slots, model)
                    new = np.repeat(fresh[first:end], np.diff(np.append(at[np.maximum(begins[first:end], a) - a], len(bit))))
                    learn(mixer, *((bit, x, gate) if new.all() else (bit[new], x[:, new], gate[new])))
                for k in range(CONTEXTS):
                    np.add.at(totals[k], slots[k] * np.uint32(2) + bit, one)
                counted += b - a
        for k, part in enumerate([*np.array_split(totals.reshape(-1, 2), parts), _share(mixer)]):
            yield pa.RecordBatch.from_arrays([pa.array([k], pa.int32()), pa.array([part.tobytes()], pa.binary())], ["part", "counts"])

    return run


def _pieces(begins: np.ndarray):
    """Ranges of the stream of about a chunk, and the bytes before them that belong to the same text.

    A piece holds whole texts, or a part of a long one. Long texts are cut at the same places wherever they lie.
    """
    a = 0
    while a < len(begins) - 1:
        b = max(a + 1, int(np.searchsorted(begins, begins[a] + _CHUNK, "right")) - 1)
        for start in range(int(begins[a]), int(begins[b]), _CHUNK):
            yield start, min(start + _CHUNK, int(begins[b])), min(_LEAD, start - int(begins[a]))
        a = b


def _add_up(parts: int):
    """Map task: log-odds of each counter of a part; of the last part, the sums of what the mixers learned."""

    def run(batches):
        total, part = None, 0
        for batch in batches:
            for k, counts in zip(batch["part"].to_pylist(), batch["counts"]):
                kind, wide = (np.uint32, np.int64) if k < parts else (np.float64, np.float64)
                counts = np.frombuffer(counts.as_buffer(), kind).astype(wide)
                total, part = counts if total is None else total + counts, k
        if total is not None:
            found = _known_odds(total) if part < parts else total
            yield pa.RecordBatch.from_arrays([pa.array([part], pa.int32()), pa.array([found.tobytes()], pa.binary())], ["part", "found"])

    return run


def _inputs(slots: list[np.ndarray], model: dict) -> tuple[np.ndarray, np.ndarray]:
    """Log-odds of every context, and the gate: how often the three longest contexts were seen in training."""
    x = np.empty((CONTEXTS, len(slots[0])), np.float32)
    for k in range(CONTEXTS):
        np.take(model["odds"][k], slots[k], out=x[k], mode="clip")
    seen = x[CONTEXTS - 3:].view(np.uint32) & np.uint32(3)
    return x, ((seen[0] << np.uint32(4)) + (seen[1] << np.uint32(2)) + seen[2]).astype(np.int64)


def _mixed(x: np.ndarray, gate: np.ndarray, model: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Log-odds that the bit is 1, before and after the correction, and the correction's place."""
    weights = model["weights"].astype(np.float32)
    total = np.take(weights[CONTEXTS], gate, mode="clip")
    for k in range(CONTEXTS):
        part = np.take(weights[k], gate, mode="clip")
        part *= x[k]
        total += part
    np.clip(total, -11, 11, out=total)
    place = gate * _STEPS + ((total + np.float32(12)) * np.float32((_STEPS - 1) / 24) + np.float32(0.5)).astype(np.int64)
    return total, total + np.take(model["corrections"].astype(np.float32), place, mode="clip"), place


def new_mixer() -> dict:
    """Weights of the contexts and corrections, before anything is learned, and how many bits each gate and place has seen."""
    weights = np.full((CONTEXTS + 1, _GATES), _WEIGHT)
    weights[CONTEXTS] = 0
    return {"weights": weights, "corrections": np.zeros(_GATES * _STEPS), "gates": np.zeros(_GATES), "places": np.zeros(_GATES * _STEPS), "turn": 0}


def learn(mixer: dict, bit: np.ndarray, x: np.ndarray, gate: np.ndarray, batch: int = 8192):
    """Online learning: weights follow the error's gradient, corrections the mean error."""
    for k in range(0, len(bit), batch):
        own = slice(k, k + batch)
        plain, refined, place = _mixed(x[:, own], gate[own], mixer)
        error = bit[own] - 1 / (1 + np.exp(-plain))
        rate = 0.5 / (1 + mixer["turn"] / 100) ** 0.5
        many = np.bincount(gate[own], minlength=_GATES)
        for j in range(CONTEXTS):
            mixer["weights"][j] += rate * np.bincount(gate[own], error * x[j, own], _GATES) / (many + 50) / 4
        mixer["weights"][CONTEXTS] += rate * np.bincount(gate[own], error, _GATES) / (many + 50)
        mixer["gates"] += many
        mixer["places"] += np.bincount(place, minlength=_GATES * _STEPS)
        p = 1 / (1 + np.exp(-refined))
        mixer["corrections"] += np.bincount(place, bit[own] - p, _GATES * _STEPS) / (
            np.bincount(place, p * (1 - p), _GATES * _STEPS) + 5 + 0.05 * mixer["places"])
        mixer["turn"] += 1


def _share(mixer: dict) -> np.ndarray:
    """What a mixer adds to the average of all: everything learned, times the bits that it was learned from."""
    return np.concatenate([(mixer["weights"] * mixer["gates"]).ravel(), mixer["corrections"] * mixer["places"], mixer["gates"], mixer["places"]])


def _average(shares: np.ndarray) -> dict:
    weights, corrections, gates, places = np.split(shares, np.cumsum([(CONTEXTS + 1) * _GATES, _GATES * _STEPS, _GATES]))
    start = new_mixer()
    return {"weights": np.where(gates > 0, weights.reshape(-1, _GATES) / np.maximum(1, gates), start["weights"]),
            "corrections": corrections / np.maximum(1, places), "learned_bits": int(gates.sum())}


def train(docs: DataFrame, text_col: str = "text") -> dict:
    """Counts, weights and corrections from all texts of ``docs``."""
    spark = docs.sparkSession
    rows = docs.select(F.col(text_col).alias("text"))
    often = np.zeros(256, np.int64)
    for byte, n in rows.mapInArrow(_count_bytes, "byte int, n bigint").groupBy("byte").agg(F.sum("n")).collect():
        often[ord(chr(byte).lower()) if byte < 128 else byte] += n
    paths = bit_paths(often)
    parts = min(1024, int(spark.conf.get("spark.sql.shuffle.partitions")))
    found = (rows.mapInArrow(_count_bits(paths, parts), "part int, counts binary").repartitionById(parts + 1, F.col("part"))
             .mapInArrow(_add_up(parts), "part int, found binary").collect())
    model = {"paths": paths, "odds": np.zeros((CONTEXTS, SLOTS), np.float32)} | _average(_share(new_mixer()))
    if found:  # tables of fixed size, whatever the corpus
        *odds, learned = [bytes(r["found"]) for r in sorted(found, key=lambda r: r["part"])]
        model |= {"odds": np.frombuffer(b"".join(odds), np.float32).reshape(CONTEXTS, SLOTS)} | _average(np.frombuffer(learned, np.float64))
    return model


def text_log10(column, model: dict) -> np.ndarray:
    """log10 of the probability that the model gives to each text."""
    stream, begins = byte_stream(column)
    out = np.zeros(len(begins) - 1)
    for a, b, lead in _pieces(begins):
        at, bit, slots = _events(stream[a - lead:b], model["paths"], lead)
        _, refined, _ = _mixed(*_inputs(slots, model), model)
        refined *= np.float32(1) - bit.astype(np.float32) * np.float32(2)
        cost = np.log(np.exp(refined) + np.float32(1))
        first, end = np.searchsorted(begins, a, "right") - 1, np.searchsorted(begins, b)
        bounds = at[np.maximum(begins[first:end], a) - a]
        out[first:end] -= np.add.reduceat(cost, bounds, dtype=np.float64) / np.log(10)
    return out


def _count_words(batches):
    for chunk in text_chunks(batches, "text"):
        words, n = np.unique(split_words(*utf8(chunk["text"]), lower=True).hashes, return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(n)], ["word", "n"])


def _score(shared):
    """Map task: the model's score, and the words' logarithms as far as the table of frequent words has them."""

    def run(batches):
        model = shared.value
        known, n = model["words"], model["counts"]
        for chunk in text_chunks(batches, "text", _READ):
            words = split_words(*utf8(chunk["text"]), lower=True)
            hashes = words.hashes.view(np.int64)
            at = np.minimum(np.searchsorted(known, hashes), len(known) - 1) if len(known) else np.zeros(len(hashes), np.int64)
            hit = known[at] == hashes if len(known) else np.zeros(len(hashes), bool)
            logs = np.where(hit, np.log10(n[at] + 1.0) if len(known) else 0, 0)
            text = words.text
            rare = np.split(hashes[~hit], np.cumsum(np.bincount(text[~hit], minlength=chunk.num_rows))[:-1])
            sizes = np.cumsum([0] + [len(r) for r in rare]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [chunk["row"].combine_chunks(), pa.array(words.counts + 1), pa.array(np.bincount(text, hit, chunk.num_rows).astype(np.int64)),
                 pa.array(np.bincount(text, logs, chunk.num_rows).astype(float)), pa.array(text_log10(chunk["text"], model)),
                 pa.ListArray.from_arrays(pa.array(sizes), pa.array(hashes[~hit]))],
                ["row", "n_tokens", "n_known", "logs", "score", "rare"])

    return run


def score(docs: DataFrame, training: DataFrame, text_col: str = "text") -> DataFrame:
    """Add ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score`` and ``score`` to ``docs``, without their texts.

    Tokens are the words and one end. ``base_score`` is the word model's log10 probability with one added to every count;
    ``score`` is the bit model's; divide it by the text's bytes for bits per byte. A null text is an empty one.
    Columns with the name of a new one are replaced.
    """
    spark = docs.sparkSession
    words = materialize(training.select(F.col(text_col).alias("text")).mapInArrow(_count_words, "word bigint, n bigint")
                        .groupBy("word").agg(F.sum("n").alias("n")), new_work_dir(spark, "word-counts"))
    ends = training.count()
    total, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    total, distinct = total + ends, distinct + (ends > 0)
    least, room = 1, _FREQUENT
    for n, size in words.groupBy("n").count().orderBy(F.desc("n")).toLocalIterator():
        room -= size
        if room < 0:
            least = n + 1
            break
    frequent = words.where(F.col("n") >= least).toArrow()
    order = np.argsort(frequent["word"].to_numpy())
    shared = spark.sparkContext.broadcast(train(training, text_col) | {
        "words": frequent["word"].to_numpy()[order], "counts": frequent["n"].to_numpy()[order]})
    others = [c for c in docs.columns if c not in (text_col, *_SCORES)]
    rows = docs.select(F.struct(*others).alias("row"), F.col(text_col).alias("text"))
    kind = rows.schema["row"].dataType.simpleString()
    scored = materialize(rows.mapInArrow(_score(shared), f"row {kind}, n_tokens bigint, n_known bigint, logs double, score double, "
                                         "rare array<bigint>"), new_work_dir(spark, "scores")).withColumn(
        "part", F.monotonically_increasing_id())
    scored = materialize(scored, new_work_dir(spark, "numbered-scores"))
    rare = (scored.select("part", F.explode("rare").alias("word")).join(words.where(F.col("n") < least), "word")
            .groupBy("part").agg(F.sum(F.log10(F.col("n") + 1)).alias("more"), F.count(F.lit(1)).alias("found")))
    base = (F.col("logs") + F.coalesce("more", F.lit(0.0)) + F.log10(F.lit(ends + 1.0))
            - F.col("n_tokens") * F.log10(F.lit(float(total + distinct + 1))))
    return scored.join(rare, "part", "left").select(
        "row.*", "n_tokens", (F.col("n_known") + F.coalesce("found", F.lit(0)) + F.lit(int(ends > 0))).alias("n_known"),
        F.lit(total).cast("bigint").alias("train_tokens"), base.alias("base_score"), "score")
