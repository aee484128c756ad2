"""Scoring of texts with a hidden Markov language model.

Every word of the training texts has its own probability in every state. The workers hold those
of the most frequent words; all others share one symbol there, and a table that stays distributed
tells how each state divides that symbol among them.

Baum-Welch trains the model: tasks run the forward-backward recursion on whole texts, Spark adds
up the expected counts, and the driver turns the sums into the next parameters. A last pass gives
the rare words their shares. A text's likelihood is exact: the scaled forward recursion over its words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidepool.llm.frames import add_in_python, bound_batches, shuffles_removed
from tidepool.sources.sinks import materialize

END = b" "  # no word holds a blank
FREQUENT = 1 << 17  # words whose probabilities every worker holds
STATES = 4
RUN = 256  # words of a text that are gone through one by one; the runs of a longer text advance side by side
SMOOTH = 0.1
OWN = 0.9  # weight of a rare word's own counts per state; the rest is alike in all states


@dataclass
class Vocabulary:
    """What the training texts hold. The symbol after those of the frequent words stands for all rare ones."""

    tokens: int
    types: int
    symbols: pa.Array  # the frequent words; a word's place is its symbol
    frequent: np.ndarray

    @property
    def rare_tokens(self) -> float:
        return self.tokens - self.frequent.sum()

    @property
    def rare_types(self) -> int:
        return self.types - len(self.symbols)


def words_of(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The words of all ``texts`` (binary), one text after the other, and how many each text has."""
    trimmed = pc.ascii_trim_whitespace(texts.cast(pa.binary()).view(pa.string()))
    words = pc.ascii_split_whitespace(pc.ascii_lower(pc.if_else(pc.equal(pc.binary_length(trimmed), 0), None, trimmed)))
    return words.flatten().cast(pa.binary()), pc.fill_null(pc.list_value_length(words), 0).to_numpy(zero_copy_only=False)


def learn_vocabulary(texts: DataFrame, frequent: int = FREQUENT) -> Vocabulary:
    """Count every token of ``texts`` (column ``text``)."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen = words_of(batch.column(0))[0].value_counts()
            yield pa.RecordBatch.from_arrays([seen.field("values"), seen.field("counts")], names=["word", "n"])
            yield pa.RecordBatch.from_arrays([pa.array([END]), pa.array([len(batch.column(0))], pa.int64())], names=["word", "n"])

    with shuffles_removed(texts.sparkSession):
        counts = materialize(texts.select(F.col("text").cast("binary")).mapInArrow(count, "word binary, n long")
                             .groupBy("word").agg(F.sum("n").alias("n")), "word-counts")
        alike = counts.groupBy("n").agg(F.count("*").alias("words")).toPandas().sort_values("n", ascending=False)
        above = alike["words"].cumsum() - alike["words"]  # words that are more frequent
        least = alike["n"][above < frequent].min() if len(alike) else 0
        top = counts.where(F.col("n") >= int(least)).orderBy(F.desc("n"), "word").limit(frequent).toPandas()
    return Vocabulary(int((alike["n"] * alike["words"]).sum()), int(alike["words"].sum()),
                      pa.array(map(bytes, top["word"]), pa.binary()), top["n"].to_numpy(np.float64))


def _symbols(texts: pa.Array, symbols: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array, np.ndarray]:
    """The symbols of all tokens and each text's number of them; the rare tokens and each text's number of those."""
    words, sizes = words_of(texts)
    ends = np.cumsum(sizes + 1) - 1
    word = np.ones(len(words) + len(sizes), bool)
    word[ends] = False
    place = np.where(word, np.cumsum(word) - 1, len(words))  # the end token comes after all words
    words = pa.concat_arrays([words, pa.array([END], pa.binary())])
    codes = pc.fill_null(pc.index_in(words, value_set=symbols), len(symbols)).to_numpy()[place]
    rare = codes == len(symbols)
    return codes, sizes + 1, words.take(pa.array(place[rare])), np.diff(np.cumsum(rare)[ends], prepend=0)


def _pack(codes: np.ndarray) -> bytes:
    """Symbols in one to four bytes each, frequent ones in fewer: the UTF-8 form of the characters with these numbers."""
    return codes.astype("<u4").tobytes().decode("utf-32-le", "surrogatepass").encode("utf-8", "surrogatepass")


def _unpack(packed: list[bytes]) -> np.ndarray:
    """The symbols of texts that follow each other."""
    return np.frombuffer(b"".join(packed).decode("utf-8", "surrogatepass").encode("utf-32-le", "surrogatepass"), "<i4")


def _runs(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where the runs of texts that follow each other begin, their sizes, and which of them start a text."""
    count = -(-lengths // RUN)
    after = np.cumsum(count)
    sizes, first = np.full(after[-1], RUN), np.zeros(after[-1], bool)
    sizes[after - 1] = lengths - (count - 1) * RUN
    first[after - count] = True
    return np.cumsum(sizes) - sizes, sizes, first


def _steps(begins: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """An order of the runs, longest first, and where their first, second, ... words lie.

    Step ``t`` is ``at[bounds[t]:bounds[t + 1]]``; the runs that reach it are the first ones of the order.
    """
    order = np.argsort(-sizes, kind="stable")
    reached = len(sizes) - np.searchsorted(sizes[order[::-1]], np.arange(sizes.max()), "right")
    bounds = np.append(0, np.cumsum(reached))
    run = np.arange(bounds[-1]) - np.repeat(bounds[:-1], reached)
    return order, begins[order][run] + np.repeat(np.arange(len(reached)), reached), bounds


def _slices(packed: list[bytes], size: int = 1 << 20) -> Iterator[tuple[int, int]]:
    """Ranges of packed texts with about ``size`` bytes each."""
    start = used = 0
    for k, text in enumerate(packed):
        used += len(text)
        if used >= size:
            yield start, k + 1
            start, used = k + 1, 0
    if start < len(packed):
        yield start, len(packed)


def _passages(likely: np.ndarray, bounds: np.ndarray, first: np.ndarray, move: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each run's probability for every state before it and at its end, scaled to a sum of one, and the scale's log10.

    ``likely`` holds the words' probabilities, one row a state, in the order of the steps; a text's first word needs no move.
    """
    now = np.repeat(np.eye(STATES, dtype=move.dtype)[:, :, None], len(first), axis=2)
    logs = np.zeros(len(first))
    for t, (low, high) in enumerate(zip(bounds, bounds[1:])):
        live = now[:, :, :high - low]
        stepped = move.T @ live
        if t == 0:
            stepped[:, :, first] = live[:, :, first]
        stepped *= likely[:, low:high]
        size = stepped.reshape(STATES * STATES, -1).sum(axis=0)
        logs[:high - low] += np.log10(size)
        np.divide(stepped, size, out=live)
    return now.transpose(2, 0, 1), logs


def _surroundings(passages: np.ndarray, first: np.ndarray, start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The states' probabilities before each run, and how well each state at its end explains the rest of the text."""
    before, after = np.tile(start, (len(first), 1)), np.ones((len(first), STATES), start.dtype)
    place = np.arange(len(first)) - np.maximum.accumulate(np.where(first, np.arange(len(first)), 0))
    order = np.argsort(place, kind="stable")
    later = np.split(order, np.flatnonzero(np.diff(place[order])) + 1)[1:]
    for runs in later:
        now = np.einsum("ri,rij->rj", before[runs - 1], passages[runs - 1])
        before[runs] = now / now.sum(axis=1, keepdims=True)
    for runs in reversed(later):
        now = np.einsum("rij,rj->ri", passages[runs], after[runs])
        after[runs - 1] = now / now.sum(axis=1, keepdims=True)
    return before, after


def _expected_counts(codes: np.ndarray, lengths: np.ndarray, start, move, emit) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Expected starts, moves between states, and emissions (per state and symbol) of texts that follow each other.

    Last come the states' probabilities at each rare word, in the order of the texts.
    """
    begins, sizes, first = _runs(lengths)
    order, at, bounds = _steps(begins, sizes)
    codes = codes[at]
    likely = np.ascontiguousarray(emit.take(codes, axis=0).T)
    before, after = np.tile(start, (len(sizes), 1)), np.ones((len(sizes), STATES), np.float32)
    if not first.all():
        passages, _ = _passages(likely, bounds, first[order], move)
        before, after = _surroundings(passages[np.argsort(order)], first, start)
    before, after, first = before[order].T, np.ascontiguousarray(after[order].T), first[order]
    ahead, scale = np.empty_like(likely), np.empty(likely.shape[1], np.float32)
    now = np.where(first, before, move.T @ before)
    for t, (low, high) in enumerate(zip(bounds, bounds[1:])):
        now = (move.T @ now[:, :high - low] if t else now) * likely[:, low:high]
        now.sum(axis=0, out=scale[low:high])
        now /= scale[low:high]
        ahead[:, low:high] = now
    likely /= scale
    after /= (ahead[:, bounds[sizes[order] - 1] + np.arange(len(order))] * after).sum(axis=0)
    moves, weight = np.zeros((STATES, STATES)), np.empty_like(ahead)
    for t in range(len(bounds) - 2, -1, -1):
        low, high = bounds[t:t + 2]
        back = after[:, :high - low]
        np.multiply(ahead[:, low:high], back, out=weight[:, low:high])
        onward = likely[:, low:high] * back
        earlier = ahead[:, bounds[t - 1]:bounds[t - 1] + high - low] if t else before * ~first
        moves += move * (earlier @ onward.T)
        back[:] = move @ onward
    emitted = np.stack([np.bincount(codes, row, len(emit)) for row in weight])
    rare = np.flatnonzero(codes == len(emit) - 1)
    return weight[:, :len(first)][:, first].sum(axis=1), moves, emitted, weight[:, rare[np.argsort(at[rare])]].T


def encode(docs: DataFrame, training: Column, vocabulary: Vocabulary, shared, text: str = "text") -> DataFrame:
    """Every row of ``docs`` with its text as symbols, its rare words, and its score under single words, as far as it is known.

    ``doc`` holds the row's number, whether ``training`` holds, and the columns other than the text as ``c0``, ``c1``, ...
    """
    frequent = docs.sparkSession.sparkContext.broadcast(vocabulary.frequent)
    whole = vocabulary.tokens + SMOOTH * (vocabulary.types + 1)

    def code(texts: pa.Array) -> list[pa.Array]:
        codes, sizes, rare, rare_sizes = _symbols(texts, shared.value)
        base = np.append(np.log10((frequent.value + SMOOTH) / whole), 0)[codes]
        ends = np.cumsum(sizes)
        return [pa.array(sizes, pa.int64()), pa.array(np.bincount(np.repeat(np.arange(len(sizes)), sizes), base, len(sizes))),
                pa.array([_pack(codes[end - size:end]) for end, size in zip(ends, sizes)], pa.binary()),
                pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(rare_sizes)), pa.int32()), rare)]

    others = [F.col(f"`{c}`").alias(f"c{k}") for k, c in enumerate(_others(docs, text))]
    packed = docs.select(F.struct(F.monotonically_increasing_id().alias("row"), training.alias("learns"), *others).alias("doc"),
                         F.col(f"`{text}`").alias("text"))
    return materialize(add_in_python(packed, "text", "n_tokens long, frequent_base double, codes binary, rare array<binary>", code, drop="text"),
                       "coded")


def _others(docs: DataFrame, text: str) -> list[str]:
    """The columns that stay beside the scores."""
    taken = {text.lower(), "n_tokens", "n_known", "train_tokens", "base_score", "score"}
    return [c for c in docs.columns if c.lower() not in taken]


def _counts_in(batch: pa.RecordBatch, model: tuple) -> Iterator[tuple[int, int, tuple]]:
    """Expected counts of some texts at a time, after the numbers of the first and of the one behind the last."""
    packed, sizes = batch.column("codes").to_pylist(), batch.column("n_tokens").to_numpy()
    for low, high in _slices(packed):
        yield low, high, _expected_counts(_unpack(packed[low:high]), sizes[low:high], *model)


def _in_few_tasks(texts: DataFrame) -> DataFrame:
    """``texts`` in as many tasks as the cores need: each hands over counts of nearly all symbols, however little it reads."""
    return texts.coalesce(2 * texts.sparkSession.sparkContext.defaultParallelism)


def _iterate(coded: DataFrame, vocabulary: Vocabulary, model: tuple) -> tuple:
    """One Baum-Welch step over the training texts of ``coded``."""
    parameters = coded.sparkSession.sparkContext.broadcast(model)

    def expect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((STATES, len(parameters.value[2]) + 1 + STATES))
        for batch in batches:
            for _, _, (starts, moves, emitted, _) in _counts_in(batch, parameters.value):
                total += np.concatenate([emitted, starts[:, None], moves], axis=1)
        at = np.flatnonzero(total.any(axis=0))
        yield pa.RecordBatch.from_arrays([pa.array(at, pa.int32()), *[pa.array(row[at], pa.float32()) for row in total]],
                                         names=["at", *[f"s{s}" for s in range(STATES)]])

    names = [f"s{s}" for s in range(STATES)]
    with shuffles_removed(coded.sparkSession):
        sums = (_in_few_tasks(coded.where("doc.learns").select("codes", "n_tokens")).mapInArrow(expect, "at int, " + ", ".join(f"{n} float" for n in names))
                .groupBy("at").agg(*[F.sum(n).alias(n) for n in names]).toPandas())
    parameters.unpersist()
    total = np.zeros((STATES, len(model[2]) + 1 + STATES))
    total[:, sums["at"].to_numpy()] = sums[names].to_numpy().T
    return _normalised(vocabulary, total[:, len(model[2])], total[:, len(model[2]) + 1:], total[:, :len(model[2])])


def _background(vocabulary: Vocabulary) -> np.ndarray:
    """Symbol frequencies over all states."""
    seen = np.append(vocabulary.frequent, vocabulary.rare_tokens) + SMOOTH
    return seen / seen.sum()


def _normalised(vocabulary: Vocabulary, start, move, emit) -> tuple:
    """Probabilities from expected counts; each symbol keeps a share of its overall frequency in every state."""
    emit = emit + _background(vocabulary) * (1 + 0.02 * emit.sum(axis=1, keepdims=True))
    start, move = start + 1, move + 1
    return ((start / start.sum()).astype(np.float32), (move / move.sum(axis=1, keepdims=True)).astype(np.float32),
            (emit / emit.sum(axis=1, keepdims=True)).T.astype(np.float32))


def train(coded: DataFrame, vocabulary: Vocabulary, steps: int = 7) -> tuple:
    """Train with ``steps`` Baum-Welch steps, each over all training texts of ``coded``."""
    noise = np.random.default_rng(11).gamma(1.0, 1.0, (STATES, len(vocabulary.symbols) + 1))
    move = np.full((STATES, STATES), 1.0) + np.eye(STATES) * 20 * STATES
    model = _normalised(vocabulary, np.ones(STATES), move, noise * _background(vocabulary) * 1e6)
    for _ in range(steps):
        model = _iterate(coded, vocabulary, model)
    return model


def _share(n: Column | float, vocabulary: Vocabulary) -> Column | float:
    """A rare word's smoothed share of all rare tokens; with no count, that of an unseen word."""
    return (n + SMOOTH) / float(vocabulary.rare_tokens + SMOOTH * (vocabulary.rare_types + 1))


def learn_rare_words(coded: DataFrame, vocabulary: Vocabulary, model: tuple) -> DataFrame:
    """``(word, n, shares)`` of every rare word: its count, and its share of the rare tokens in each state.

    The shares of all rare words and one unseen word add up to one in every state.
    """
    parameters = coded.sparkSession.sparkContext.broadcast(model)
    names = [f"s{s}" for s in range(STATES)]

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, high, (_, _, _, weight) in _counts_in(batch, parameters.value):
                rare = batch.column("rare").slice(low, high - low).flatten()
                yield pa.RecordBatch.from_arrays([rare, *map(pa.array, weight.T)], names=["word", *names])

    with shuffles_removed(coded.sparkSession):
        counts = materialize(coded.where("doc.learns").select("codes", "n_tokens", "rare")
                             .mapInArrow(weigh, "word binary, " + ", ".join(f"{n} float" for n in names))
                             .groupBy("word").agg(F.count("*").alias("n"), *[F.sum(c).cast("float").alias(c) for c in names]), "rare-words")
        totals = counts.agg(*[F.sum(n) for n in names]).first()
    own = [F.col(n) * float(vocabulary.rare_tokens / max(total or 0, 1e-9)) for n, total in zip(names, totals)]
    return counts.select("word", "n", F.array(*[_share(OWN * o + (1 - OWN) * F.col("n"), vocabulary) for o in own])
                         .cast("array<float>").alias("shares"))


def _log10_likelihoods(texts: list[np.ndarray], shares: np.ndarray, model: tuple) -> np.ndarray:
    """Exact log10 probability of each text, given as symbols; ``shares`` are those of its rare words, in order."""
    start, move, emit = (x.astype(np.float64) for x in model)
    codes = np.concatenate(texts)
    begins, sizes, first = _runs(np.array([len(t) for t in texts]))
    order, at, bounds = _steps(begins, sizes)
    likely = emit.take(codes, axis=0)
    likely[codes == len(emit) - 1] *= shares.reshape(-1, STATES)
    passages, logs = _passages(np.ascontiguousarray(likely.take(at, axis=0).T), bounds, first[order], move)
    back = np.argsort(order)
    passages = passages[back]
    before, _ = _surroundings(passages, first, start)
    return np.bincount(np.cumsum(first) - 1, logs[back] + np.log10(np.einsum("ri,rij->r", before, passages)))


def score(coded: DataFrame, names: list[str], vocabulary: Vocabulary, model: tuple, rare_words: DataFrame) -> DataFrame:
    """The columns ``names`` of encoded rows plus ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score`` and ``score``."""
    parameters = coded.sparkSession.sparkContext.broadcast(model)
    whole = vocabulary.tokens + SMOOTH * (vocabulary.types + 1)

    def measure(codes: pa.Array, shares: pa.Array) -> list[pa.Array]:
        packed = codes.to_pylist()
        found = [_log10_likelihoods([_unpack([c]) for c in packed[low:high]],
                                    shares.slice(low, high - low).flatten().to_numpy(zero_copy_only=False), parameters.value)
                 for low, high in _slices(packed)]
        return [pa.array(np.concatenate(found) if found else [], pa.float64())]

    unseen = F.array_repeat(F.lit(_share(0.0, vocabulary)).cast("float"), STATES)
    n = F.coalesce("n", F.lit(0))
    looked_up = (coded.select(F.col("doc.row").alias("row"), F.posexplode("rare").alias("place", "word")).join(rare_words, "word", "left")
                 .groupBy("row").agg(F.sum(F.log10((n + SMOOTH) / whole)).alias("rare_base"), F.count_if(F.col("n").isNull()).alias("unknown"),
                                     F.array_sort(F.collect_list(F.struct("place", F.coalesce("shares", unseen).alias("shares")))).alias("words"))
                 .withColumn("shares", F.flatten(F.col("words.shares"))).drop("words"))
    scored = add_in_python(coded.drop("rare").join(looked_up, F.col("doc.row") == F.col("row"), "left").drop("row"),
                           ["codes", "shares"], "score double", measure, drop=["codes", "shares"])
    return scored.select(
        *[F.col(f"doc.c{k}").alias(c) for k, c in enumerate(names)], "n_tokens",
        (F.col("n_tokens") - F.coalesce("unknown", F.lit(0))).alias("n_known"),
        F.lit(vocabulary.tokens).cast("long").alias("train_tokens"),
        (F.col("frequent_base") + F.coalesce("rare_base", F.lit(0.0))).alias("base_score"), "score")


def train_and_score(docs: DataFrame, training: Column, text: str = "text", frequent: int = FREQUENT) -> DataFrame:
    """Learn from the rows where ``training`` holds and score all rows.

    The result is ``docs`` without its text plus ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score`` and
    ``score``. ``score`` is the hidden Markov model's log10 probability of the whole text,
    ``base_score`` that of independent words. Null and empty texts consist of the end token
    alone; repeated rows are scored one by one. With an empty training set all words are
    unknown and both scores stay finite. Columns with the names of the added ones give way.
    """
    bound_batches(docs.sparkSession)
    vocabulary = learn_vocabulary(docs.where(training).select(F.col(f"`{text}`").alias("text")), frequent)
    coded = encode(docs, training, vocabulary, docs.sparkSession.sparkContext.broadcast(vocabulary.symbols), text)
    model = train(coded, vocabulary)
    return score(coded, _others(docs, text), vocabulary, model, learn_rare_words(coded, vocabulary, model))
