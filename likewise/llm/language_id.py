"""Language identification with a small bidirectional GRU over bytes.

The network reads the bytes of each word in both directions and gives every
byte a distribution over the languages; a document's probabilities pool those
of all its bytes.  It is trained here with numpy by backpropagation through
time, on a bounded sample of labelled documents.  States start afresh at each
word, so the network runs once per distinct word, whatever a text's length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from likewise.llm.words import LOWER, WordMemo, byte_class, split_words, sum_by_row, text_slices

UNDETERMINED = "und"
_SEPARATORS = byte_class(bytes(b for b in range(128) if not chr(b).isalpha()))
_HELD_WORDS = 1 << 18  # words whose scores are added up at a time
_PIECE = 24  # bytes the network reads in one go; longer words are read in pieces


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(-1, keepdims=True))
    return e / e.sum(-1, keepdims=True)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-x))


class ByteGru:
    """A GRU in each direction and one output layer; byte 0 pads after a word."""

    def __init__(self, languages: int, hidden: int = 16, seed: int = 5):
        rng = np.random.default_rng(seed)
        self.hidden = hidden

        def weights(*shape: int) -> np.ndarray:
            return (rng.standard_normal(shape) / np.sqrt(hidden)).astype(np.float32)

        self.p = {"out": weights(2 * hidden, languages), "out_b": np.zeros(languages, np.float32)}
        for way in ("f", "b"):  # gates in one matrix: update, reset, candidate
            self.p |= {f"{way}_in": weights(256, 3 * hidden), f"{way}_h": weights(hidden, 3 * hidden)}

    def _run(self, way: str, data: np.ndarray, keep: list | None = None) -> np.ndarray:
        """States after each byte; padding leaves a state as it is."""
        h, n = self.hidden, len(data)
        state = np.zeros((n, h), np.float32)
        states = np.zeros((data.shape[1], n, h), np.float32)
        steps = range(data.shape[1]) if way == "f" else range(data.shape[1] - 1, -1, -1)
        for t in steps:
            given, own = self.p[f"{way}_in"][data[:, t]], state @ self.p[f"{way}_h"]
            gates = _sigmoid(given[:, :2 * h] + own[:, :2 * h])
            update, reset = gates[:, :h], gates[:, h:]
            candidate = np.tanh(given[:, 2 * h:] + reset * own[:, 2 * h:])
            live = (data[:, t] > 0)[:, None]
            update = np.where(live, update, 0)
            if keep is not None:
                keep.append((t, state, own[:, 2 * h:], update, reset, candidate))
            state = state + update * (candidate - state)
            states[t] = state
        return states

    def log_probabilities(self, data: np.ndarray) -> np.ndarray:
        """Log-probability of each language at each byte: bytes, words, languages."""
        both = np.concatenate((self._run("f", data), self._run("b", data)), 2)
        logits = both @ self.p["out"] + self.p["out_b"]
        logits -= logits.max(-1, keepdims=True)
        return logits - np.log(np.exp(logits).sum(-1, keepdims=True))

    def gradients(self, data: np.ndarray, labels: np.ndarray) -> tuple[float, dict[str, np.ndarray]]:
        """Mean cross-entropy over all bytes, and its gradients by backpropagation through time."""
        h = self.hidden
        kept: dict[str, list] = {"f": [], "b": []}
        both = np.concatenate([self._run(way, data, kept[way]) for way in ("f", "b")], 2)
        chances = _softmax(both @ self.p["out"] + self.p["out_b"])
        live = (data.T > 0)
        count = max(1, int(live.sum()))
        loss = -np.log(chances[:, np.arange(len(labels)), labels] + 1e-9)[live].sum() / count
        error = chances
        error[:, np.arange(len(labels)), labels] -= 1
        error = error * live[:, :, None] / count
        g = {"out": np.einsum("tnh,tnl->hl", both, error), "out_b": error.sum((0, 1))}
        into = error @ self.p["out"].T
        for k, way in enumerate(("f", "b")):
            g |= {f"{way}_in": np.zeros((256, 3 * h), np.float32), f"{way}_h": np.zeros((h, 3 * h), np.float32)}
            carried = np.zeros((data.shape[0], h), np.float32)
            for t, before, own, update, reset, candidate in reversed(kept[way]):
                d = carried + into[t][:, k * h:(k + 1) * h]
                d_candidate = d * update * (1 - candidate ** 2)
                d_update = d * (candidate - before) * update * (1 - update)
                d_reset = d_candidate * own * reset * (1 - reset)
                to_own = np.concatenate((d_update, d_reset, d_candidate * reset), 1)
                g[f"{way}_h"] += before.T @ to_own
                np.add.at(g[f"{way}_in"], data[:, t], np.concatenate((d_update, d_reset, d_candidate), 1))
                carried = d * (1 - update) + to_own @ self.p[f"{way}_h"].T
            g[f"{way}_in"][0] = 0
        return float(loss), g


def word_bytes(words: list[bytes], width: int = _PIECE) -> np.ndarray:
    """One row of bytes per word, cut at ``width`` and padded with zeros."""
    return np.frombuffer(b"".join(w[:width].ljust(width, b"\0") for w in words), np.uint8).reshape(-1, width)


def _pieces(word: bytes) -> list[bytes]:
    return [word[k:k + _PIECE] for k in range(0, len(word), _PIECE)]


def train(samples: list[tuple[str, str]], steps: int = 500, batch: int = 256, seed: int = 5) -> tuple[list[str], ByteGru]:
    """Fits the network to (text, language) pairs; every language weighs the same.  Returns its languages too."""
    languages = sorted({language for _, language in samples})
    model = ByteGru(len(languages), seed=seed)
    pools = []
    for language in languages:
        column = pa.array([text for text, own in samples if own == language], pa.string())
        words = split_words(column, _SEPARATORS, LOWER)
        pools.append(word_bytes([piece for a, b in zip(words.starts, words.ends, strict=True)
                                 for piece in _pieces(LOWER[words.data[a:b]].tobytes())]))
    known = [i for i, pool in enumerate(pools) if len(pool)]
    if len(known) < 2:
        return languages, model
    rng = np.random.default_rng(seed)
    mean = {k: np.zeros_like(v) for k, v in model.p.items()}
    square = {k: np.zeros_like(v) for k, v in model.p.items()}
    for step in range(1, steps + 1):
        labels = rng.choice(known, batch)
        data = np.stack([pools[i][rng.integers(len(pools[i]))] for i in labels])
        data = data[:, :max(1, int((data > 0).any(0).sum()))]
        _, gradients = model.gradients(data, labels)
        rate = 0.02 * min(1, 2 * (1 - step / (steps + 1)))
        for k, g in gradients.items():  # Adam
            mean[k] += 0.1 * (g - mean[k])
            square[k] += 0.01 * (g * g - square[k])
            model.p[k] -= rate * (mean[k] / (1 - 0.9 ** step)) / (np.sqrt(square[k] / (1 - 0.99 ** step)) + 1e-8)
    return languages, model


class LanguageReader:
    """Pooled language scores of whole columns of texts."""

    def __init__(self, model: ByteGru):
        self._model = model
        self._memo = WordMemo(self._words)

    def _words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Summed log-probabilities of each word's bytes."""
        pieces, owner = [], []
        for i, word in enumerate(words):
            own = _pieces(LOWER[np.frombuffer(word.encode(), np.uint8)].tobytes())
            pieces += own
            owner += [i] * len(own)
        sums = np.zeros((len(words), len(self._model.p["out_b"])), np.float32)
        lengths = np.fromiter(map(len, pieces), np.int64, len(pieces))
        owners, order = np.array(owner, np.int64), np.argsort(lengths, kind="stable")
        for k in range(0, len(order), 2048):  # words of like lengths together need little padding
            part = order[k:k + 2048]
            data = word_bytes([pieces[i] for i in part], int(lengths[part].max()))
            scores = self._model.log_probabilities(data) * (data.T > 0)[:, :, None]
            np.add.at(sums, owners[part], scores.sum(0))
        return sums, np.ones(len(words), np.int64)

    def scores(self, column: pa.Array) -> np.ndarray:
        """Probabilities of each language for each text."""
        words = split_words(column, _SEPARATORS, LOWER)
        if not len(words.hashes):
            return np.full((len(column), len(self._model.p["out_b"])), 1 / len(self._model.p["out_b"]))
        slots = self._memo.look_up(words)
        total = np.zeros((len(column), self._memo.values.shape[1]))
        for start in range(0, len(slots), _HELD_WORDS):  # a long text has more words than scores fit in memory
            part = self._memo.values[slots[start:start + _HELD_WORDS]].astype(np.float64)
            total += sum_by_row(part, np.clip(words.rows - start, 0, len(part)))
        size = sum_by_row(words.ends - words.starts, words.rows)
        # The root of the size keeps a sure verdict on long texts short of exactly 1.
        return _softmax(total / np.sqrt(np.maximum(size, 1))[:, None])


def held_out(id_column: str, folds: int = 5) -> F.Column:
    """Whether a document belongs to the fold that training never sees."""
    return F.crc32(F.col(id_column).cast("string")) % folds == 0


def labelled_sample(docs: DataFrame, per_language: int, id_column: str, text_column: str,
                    language_column: str) -> list[tuple[str, str]]:
    """Texts and languages of at most ``per_language`` training documents of each language.

    Documents are drawn by a hash of their ids; only ids are ranked, then the
    chosen texts are read.
    """
    usable = docs.where(F.col(text_column).isNotNull() & F.col(language_column).isNotNull() & ~held_out(id_column))
    order = Window.partitionBy(language_column).orderBy(F.xxhash64(F.col(id_column).cast("string")), id_column)
    chosen = (usable.select(id_column, language_column).select(id_column, F.row_number().over(order).alias("rank"))
              .where(F.col("rank") <= per_language).select(id_column).collect())
    if not chosen:
        return []
    rows = usable.where(F.col(id_column).isin([r[0] for r in chosen])).select(text_column, language_column, id_column)
    return [(r[0], r[1]) for r in sorted(rows.collect(), key=lambda r: (str(r[2]), r[0]))]


def identify_languages(docs: DataFrame, per_language: int = 100, *, id_column: str = "doc_id",
                       text_column: str = "text", language_column: str = "lang",
                       returned: list[str] | None = None, unlearned: str = UNDETERMINED) -> DataFrame:
    """Predicts the language of every whole text; learns from the documents that are not held out.

    The training sample is bounded by ``per_language`` documents of each
    language.  Returns one row per input row with the columns ``returned`` (all by
    default), and ``held_out``, ``lang_pred`` and ``score`` (0 to 1; such columns of
    the input are replaced).  A text that is null or has no letter gets ``und`` and 0.  When no
    labelled document can be learned from, every other text gets ``unlearned`` and 0.
    """
    added = ("held_out", "lang_pred", "score")
    kept = [c for c in (docs.columns if returned is None else returned) if c not in added]
    samples = labelled_sample(docs, per_language, id_column, text_column, language_column)
    has_letter = F.coalesce(F.col(text_column).rlike(r"\p{L}"), F.lit(False))
    # The input's own columns travel in one struct, where their names can't clash with others.
    # A text that is kept is not sent there again.
    others = [c for c in kept if c != text_column] or kept
    own = [F.col(f"kept.`{c}`") if c in others else F.col("text").alias(c) for c in kept]
    carried = ["kept", "held_out"] if others == kept else ["text", "kept", "held_out"]
    rows = docs.select(F.col(text_column).alias("text"), has_letter.alias("has_letter"),
                       F.struct(*[F.col(f"`{c}`") for c in others]).alias("kept"), held_out(id_column).alias("held_out"))
    if not samples:
        language = F.when(F.col("has_letter"), F.lit(unlearned)).otherwise(F.lit(UNDETERMINED))
        return rows.select(*own, "held_out", language.alias("lang_pred"), F.lit(0.0).alias("score"))
    shared = docs.sparkSession.sparkContext.broadcast(train(samples))

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        languages, network = shared.value
        reader, names = LanguageReader(network), np.array(languages, object)
        for batch in (part for whole in batches for part in text_slices(whole, 0)):
            chances = reader.scores(batch.column(0))
            letters = batch.column(1).to_numpy(zero_copy_only=False)
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in carried), pa.array(np.where(letters, names[chances.argmax(1)], UNDETERMINED), pa.string()),
                 pa.array(np.where(letters, chances.max(1), 0.0))], [*carried, "lang_pred", "score"])

    schema = rows.select(*carried).schema.add("lang_pred", "string").add("score", "double")
    return rows.mapInArrow(predict, schema).select(*own, *added)
