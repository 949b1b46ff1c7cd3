"""Secret scans: fixed rules, plus a small character network over every other candidate.

Three rules always report: an assignment to a name such as ``password`` or ``api_key``, an
access key id, and a long run of hexadecimal digits.  Every other long token is a candidate, and
so is what a rule's finding leaves of one, if still long.  A convolutional network reads each
candidate with the text around it and adds those that look like secrets.

The network is trained on labelled findings.  All findings of the rules in the corpus are secrets.
Generated examples add keys in other formats and harmless tokens that
resemble them.  The corpus's other candidates have no label and are not used.  Half of the
findings lose their context, so that the token has to tell.  Scores are calibrated on findings kept out of
training, and the threshold is the highest that still finds ``MIN_RECALL`` of the secrets there.

Training starts from a network that knows the generated examples.  The corpus's findings are dealt into parts,
each with generated examples of its own.  In each of a few rounds, every part trains a copy of the network in
its own task, and the mean of the copies goes into the next round.

Texts are scanned whole.  NULL and empty texts have no spans.
"""

from __future__ import annotations

import base64
import math
import re
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from amrlake.llm.learning import fit_logistic, sigmoid
from amrlake.sources.storage import store

KINDS = ("assign", "access", "hex", "model")
ASSIGNMENT = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE
)
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]{12,}")
HEX_RUN = re.compile(r"[0-9a-f]{32,}")
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{16,}")
# Texts without any of these have neither a rule's finding nor a candidate.
WORTH_A_LOOK = r"(?i:password|passwd|secret|token|api_?key)|[A-Za-z0-9+/_=-]{16}"
CONTEXT = 24
PIECE = 48
MIN_RECALL = 0.98
PART_FINDINGS, PART_GENERATED = 2000, 4000
ROUNDS, ROUND_EPOCHS = 3, 2
_TOKEN, _END = "\x01", "\x02"
_SPAN = "array<struct<kind:string,start:bigint,end:bigint,window:string>>"


def rule_spans(text: str) -> list[tuple[str, int, int]]:
    """What the fixed rules find, leftmost first and without overlaps within a kind."""
    found = [("assign", *m.span()) for m in ASSIGNMENT.finditer(text) if len(m[2]) >= 8]
    found += [("access", *m.span()) for m in ACCESS_KEY.finditer(text)]
    return found + [("hex", *m.span()) for m in HEX_RUN.finditer(text)]


def _window(text: str, start: int, end: int) -> str:
    before, after = text[max(0, start - CONTEXT) : start], text[end : end + CONTEXT]
    return f"{before}{_TOKEN}{text[start:end]}{_END}{after}"


def spans(text: str) -> list[dict]:
    """Rule findings and further candidates (kind ``model``), each with the text around it."""
    found = rule_spans(text)
    at = 0
    for start, end in [*sorted((start, end) for _, start, end in found), (len(text), len(text))]:
        found += [("model", *m.span()) for m in CANDIDATE.finditer(text, at, max(at, start))]
        at = max(at, end)
    found.sort(key=lambda s: (s[1], KINDS.index(s[0])))
    return [{"kind": k, "start": a, "end": b, "window": _window(text, a, b)} for k, a, b in found]


def candidate_spans(text: Column) -> Column:
    """Array of :func:`spans` for a text column."""
    kind = pa.list_(
        pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("window", pa.string())])
    )

    @F.arrow_udf(_SPAN)
    def scan(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            found: list[list[dict]] = [[] for _ in range(len(texts))]
            look = pc.indices_nonzero(pc.fill_null(pc.match_substring_regex(texts, WORTH_A_LOOK), False))
            for i, t in zip(look.to_pylist(), texts.take(look).to_pylist()):
                found[i] = spans(t)
            yield pa.array(found, type=kind)

    return scan(text)


# The network -----------------------------------------------------------------------

_LENGTH = 2 * CONTEXT + PIECE + 2
_SYMBOLS = 130  # ASCII, one for all else, one for padding
_WIDTH, _EMBEDDING, _FILTERS = 5, 8, 32


def pieces(window: str) -> list[str]:
    """The window once for each ``PIECE`` characters of its token, with the same text around them."""
    before, _, rest = window.partition(_TOKEN)
    token, _, after = rest.rpartition(_END)
    starts = range(0, max(len(token), 1), PIECE)
    return [f"{before[-CONTEXT:]}{_TOKEN}{token[start : start + PIECE]}{_END}{after[:CONTEXT]}" for start in starts]


def encode(windows: Iterable[str]) -> tuple[np.ndarray, np.ndarray]:
    """Symbols of each window, and the window each row belongs to; long tokens take several rows."""
    rows, owner = [], []
    for i, window in enumerate(windows):
        for piece in pieces(window):
            piece = " " * (CONTEXT - piece.index(_TOKEN)) + piece
            codes = np.frombuffer(piece.encode("utf-32-le", "surrogatepass"), dtype="<u4")
            row = np.full(_LENGTH, _SYMBOLS - 1, dtype=np.int64)
            row[: len(codes)] = np.minimum(codes, _SYMBOLS - 2)
            rows.append(row)
            owner.append(i)
    return np.array(rows, dtype=np.int64).reshape(-1, _LENGTH), np.array(owner, dtype=np.int64)


@dataclass
class SecretNetwork:
    """Embedding, one convolution, the largest response of each filter, and a linear output."""

    embedding: np.ndarray
    filters: np.ndarray
    bias: np.ndarray
    output: np.ndarray
    calibration: tuple[float, float] = (1.0, 0.0)
    threshold: float = 0.5

    @classmethod
    def fresh(cls, random: np.random.Generator) -> SecretNetwork:
        return cls(
            random.normal(0, 0.5, (_SYMBOLS, _EMBEDDING)),
            random.normal(0, (2 / (_WIDTH * _EMBEDDING)) ** 0.5, (_WIDTH * _EMBEDDING, _FILTERS)),
            np.zeros(_FILTERS),
            random.normal(0, 0.1, _FILTERS + 1),
        )

    def weights(self) -> list[np.ndarray]:
        return [self.embedding, self.filters, self.bias, self.output]

    def flat_weights(self) -> np.ndarray:
        return np.concatenate([w.ravel() for w in self.weights()])

    def with_weights(self, flat: np.ndarray) -> SecretNetwork:
        """A network of the same shape whose weights are those of ``flat``, one after another."""
        ends = np.cumsum([w.size for w in self.weights()])
        return SecretNetwork(*(part.reshape(w.shape) for part, w in zip(np.split(flat.copy(), ends[:-1]), self.weights())))

    def _forward(self, symbols: np.ndarray) -> tuple[np.ndarray, ...]:
        embedded = self.embedding[symbols]
        steps = _LENGTH - _WIDTH + 1
        patches = np.concatenate([embedded[:, k : k + steps] for k in range(_WIDTH)], axis=2)
        response = patches @ self.filters + self.bias
        where = response.argmax(axis=1)
        pooled = np.maximum(np.take_along_axis(response, where[:, None], axis=1)[:, 0], 0)
        return patches, where, pooled, pooled @ self.output[:-1] + self.output[-1]

    def logits(self, symbols: np.ndarray) -> np.ndarray:
        parts = [self._forward(symbols[i : i + 512])[3] for i in range(0, len(symbols), 512)]
        return np.concatenate(parts) if parts else np.zeros(0)

    def train(self, symbols: np.ndarray, labels: np.ndarray, random: np.random.Generator, epochs: int = 12, rate: float = 0.004) -> None:
        """Adam on the logistic loss, in batches of 128."""
        weights = self.weights()
        first, second = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
        step = 0
        for _ in range(epochs):
            order = random.permutation(len(labels))
            for start in range(0, len(order), 128):
                rows = order[start : start + 128]
                step += 1
                for w, g, m, v in zip(weights, self._gradients(symbols[rows], labels[rows]), first, second):
                    m += 0.1 * (g - m)
                    v += 0.001 * (g**2 - v)
                    w -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)

    def _gradients(self, symbols: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        patches, where, pooled, logit = self._forward(symbols)
        error = (sigmoid(logit) - labels) / len(labels)
        output = np.append(error @ pooled, error.sum())
        slope = error[:, None] * self.output[:-1] * (pooled > 0)
        seen = np.take_along_axis(patches, where[:, :, None], axis=1)  # the patch each filter chose
        filters = np.einsum("bf,bfp->pf", slope, seen)
        into_patch = slope[:, :, None] * self.filters.T
        embedding = np.zeros_like(self.embedding)
        for k in range(_WIDTH):
            chosen = np.take_along_axis(symbols, where + k, axis=1)
            np.add.at(embedding, chosen, into_patch[:, :, k * _EMBEDDING : (k + 1) * _EMBEDDING])
        return [embedding, filters, slope.sum(axis=0), output]

    def best_logits(self, windows: list[str]) -> np.ndarray:
        """The logit of each window's most suspicious piece."""
        symbols, owner = encode(windows)
        best = np.full(len(windows), -np.inf)
        np.maximum.at(best, owner, self.logits(symbols))
        return best

    def scores(self, windows: list[str]) -> np.ndarray:
        """Calibrated probability that each window's token is a secret."""
        return sigmoid(self.calibration[0] * self.best_logits(windows) + self.calibration[1])


def generated_findings(count: int, random: np.random.Generator) -> list[tuple[str, int]]:
    """Made-up windows: random keys in common formats, and harmless tokens that resemble them."""
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"
    syllables = (
        "a able ach al an ant auf aux ber bl by cal ch char class con de di dor e ein el eur ex fer for ge get gra gue"
        " heit hy i ic ich ing is jo ka keit le lich lo ly ma men ment my name ness no o or ou pa ph pre qu ra ris sch"
        " set ski st sy te th ti tion tor u un ung va ver wa wh xi y za zu"
    ).split()

    def pick(symbols: str, n: int) -> str:
        return "".join(random.choice(list(symbols), n))

    def word() -> str:
        return "".join(random.choice(syllables, random.integers(1, 4)))

    def secret() -> str:
        size = int(random.integers(16, 64))
        return (
            lambda: pick(letters, size),
            lambda: pick(letters[:-10], size),
            lambda: pick("0123456789abcdef", size),
            lambda: f"{word()[:4]}_{pick(letters, size)}",
            lambda: base64.b64encode(random.bytes(size)).decode(),
        )[random.integers(5)]()

    def harmless() -> str:
        year = f"{random.integers(1990, 2030)}-{random.integers(1, 13):02d}-{random.integers(1, 29):02d}"
        return (
            lambda: "-".join([*(word() for _ in range(4)), str(random.integers(1, 3000))]),
            lambda: f"{word()}{word()}{word()}{word()}{random.integers(1, 1000)}",
            lambda: f"{year}T{word()}-{word()}{word()}",
            lambda: f"/{word()}/{word()}{word()}/{word()}/{random.integers(1, 100_000)}",
            lambda: f"{word()}_{word()}_{word()}_v{random.integers(1, 99)}_{word()}",
            lambda: random.choice(["-", "_", "/"]).join(word() for _ in range(6)),
            lambda: "".join(word() for _ in range(8)),
            lambda: "".join(word().capitalize() for _ in range(6)),
            lambda: random.choice(["", "_"]).join(word().upper() for _ in range(6)),
            lambda: random.choice(list("-=_+/")) * int(random.integers(16, 100)),
            lambda: pick("0123456789", int(random.integers(16, 24))),
        )[random.integers(11)]()

    found = []
    for i in range(count):
        before, after = (" ".join(word() for _ in range(6)) for _ in range(2))
        found.append((f"{before[:CONTEXT - 1]} {_TOKEN}{secret() if i % 2 else harmless()}{_END} {after[:CONTEXT - 1]}", i % 2))
    return found


def _without_context(window: str) -> str:
    return _TOKEN + window.partition(_TOKEN)[2].rpartition(_END)[0] + _END


def labelled_examples(
    findings: list[tuple[str, int]], random: np.random.Generator, generated: int = 8000
) -> tuple[list[tuple[str, int]], np.ndarray]:
    """Findings, half of them without context, and generated ones; and which of all are kept out of training."""
    rows = [(_without_context(w), y) for w, y in findings[::2]] + findings[1::2] + generated_findings(generated, random)
    out = np.zeros(len(rows), dtype=bool)
    for label in (0, 1):  # a quarter of each class, so that both can be told apart while calibrating
        own = random.permutation([i for i, (_, y) in enumerate(rows) if y == label])
        out[own[: -(-len(own) // 4)]] = True
    return rows, out


def calibrate(network: SecretNetwork, logits: np.ndarray, labels: np.ndarray, counts: np.ndarray) -> None:
    """Set the curve and the threshold from the logits of examples kept out of training, each seen ``counts`` times."""
    curve = fit_logistic(logits[:, None], labels, counts, ridge=1e-4)
    network.calibration = (float(curve[0]), float(curve[1]))
    secrets = labels == 1
    scores = sigmoid(curve[0] * logits[secrets] + curve[1])
    order = np.argsort(scores)
    reached = np.cumsum(counts[secrets][order])
    network.threshold = float(scores[order][np.searchsorted(reached, math.floor((1 - MIN_RECALL) * (reached[-1] - 1)), "right")])


def fit(findings: list[tuple[str, int]], seed: int = 7, generated: int = 8000) -> SecretNetwork:
    """Train on three quarters of the labelled windows; calibrate and set the threshold on the rest."""
    random = np.random.default_rng(seed)
    rows, out = labelled_examples(findings, random, generated)
    kept_out = [row for row, kept in zip(rows, out) if kept]
    training = [row for row, kept in zip(rows, out) if not kept]
    symbols, owner = encode([w for w, _ in training])
    labels = np.array([y for _, y in training], dtype=float)[owner]
    network = SecretNetwork.fresh(random)
    network.train(symbols, labels, random)
    truth = np.array([y for _, y in kept_out], dtype=float)
    calibrate(network, network.best_logits([w for w, _ in kept_out]).clip(-20, 20), truth, np.ones(len(truth)))
    return network


def rule_findings(scanned: DataFrame) -> DataFrame:
    """The different rule findings of the corpus as windows, long ones in pieces."""

    @F.pandas_udf("array<string>")
    def split(windows: pd.Series) -> pd.Series:
        return windows.map(pieces)

    found = scanned.select(F.explode("candidates").alias("c")).where("c.kind <> 'model'")
    return found.select(F.explode(split("c.window")).alias("window")).distinct()


def training_examples(findings: DataFrame, seed: int = 7) -> DataFrame:
    """All findings and generated examples as (part, window, label, kept_out), in parts of about ``PART_FINDINGS`` findings."""
    findings = store(findings, "rule-findings")
    parts = max(1, math.ceil(findings.count() / PART_FINDINGS))
    dealt = findings.select(F.pmod(F.xxhash64("window"), F.lit(parts)).alias("part"), "window")
    every_part = findings.sparkSession.range(parts).select(F.col("id").alias("part"), F.lit(None).cast("string").alias("window"))

    def examples(group: pd.DataFrame) -> pd.DataFrame:
        part = int(group["part"].iloc[0])
        own = [(window, 1) for window in sorted(group["window"].dropna())]
        rows, out = labelled_examples(own, np.random.default_rng([seed, part]), PART_GENERATED)
        return pd.DataFrame({"part": part, "window": [w for w, _ in rows], "label": [y for _, y in rows], "kept_out": out})

    made = dealt.unionByName(every_part).groupBy("part").applyInPandas(
        examples, "part long, window string, label int, kept_out boolean"
    )
    return store(made, "secret-examples")


@lru_cache(maxsize=2)
def _start(seed: int) -> SecretNetwork:
    """The network that knows generated examples only; it is the same for every corpus."""
    return fit([], seed)


def _trained_copy(network: SecretNetwork, seed: list[int]) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """A function that trains a copy of the network on one part's examples and returns its weights, times 2**32."""

    def train(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["window", "label"])
        own = network.with_weights(network.flat_weights())
        symbols, owner = encode(group["window"])
        random = np.random.default_rng([*seed, int(group["part"].iloc[0])])
        own.train(symbols, group["label"].to_numpy(float)[owner], random, ROUND_EPOCHS, rate=0.001)
        weights = np.rint(own.flat_weights() * 2**32).astype(np.int64)
        return pd.DataFrame({"place": np.arange(len(weights)), "weight": weights})

    return train


def fit_corpus(examples: DataFrame, seed: int = 7) -> SecretNetwork:
    """Train on all examples, each part in its own task; calibrate and set the threshold on those kept out."""
    network = _start(seed)
    training = examples.where("not kept_out").groupBy("part")
    for number in range(ROUNDS):
        copies = training.applyInPandas(_trained_copy(network, [seed, number]), "place int, weight long")
        # Whole numbers add up to the same sum in any order, so that reruns agree.
        sums = copies.groupBy("place").agg(F.sum("weight").alias("total"), F.count("*").alias("n")).orderBy("place")
        network = network.with_weights(np.array([r["total"] / r["n"] / 2**32 for r in sums.collect()]))

    @F.pandas_udf("double")
    def logit(windows: pd.Series) -> pd.Series:
        return pd.Series(np.floor(network.best_logits(list(windows)).clip(-20, 20) * 100) / 100)

    judged = examples.where("kept_out").select("label", logit("window").alias("logit"))
    counted = judged.groupBy("label", "logit").agg(F.count("*").alias("n")).orderBy("label", "logit").collect()
    calibrate(network, *(np.array([r[c] for r in counted], dtype=float) for c in ("logit", "label", "n")))
    return network


def find_secrets(documents: DataFrame) -> DataFrame:
    """Per document, ``doc_id`` and ``secrets``: an array of (kind, start, end, score) by start.

    Positions count characters and ends are exclusive.  Findings of the rules have score 1;
    those of kind ``model`` have the network's score.  Other columns are ignored.  Every row gets the
    secrets of its own text, also where rows have no ``doc_id`` or share one.
    """
    return _judged(documents, F.col("doc_id"))


def _judged(documents: DataFrame, key: Column) -> DataFrame:
    """The secrets of every row's text beside its ``key``."""
    scanned = store(documents.select(key, candidate_spans(F.col("text")).alias("candidates")), "secret-candidates")
    network = fit_corpus(training_examples(rule_findings(scanned)))

    @F.pandas_udf("array<double>")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for rows in batches:
            sizes = [len(r) for r in rows]
            scores = network.scores([w for r in rows for w in r])
            yield pd.Series(np.split(scores, np.cumsum(sizes)[:-1])) if sizes else pd.Series([], dtype=object)

    windows = F.transform("candidates", lambda c: F.when(c["kind"] == "model", c["window"]).otherwise(""))
    scored = scanned.withColumn("scores", score(windows))
    spans_ = F.zip_with(
        "candidates",
        "scores",
        lambda c, s: F.struct(
            c["kind"].alias("kind"),
            c["start"].alias("start"),
            c["end"].alias("end"),
            F.when(c["kind"] == "model", s).otherwise(1.0).alias("score"),
        ),
    )
    kept = F.filter(spans_, lambda s: (s["kind"] != "model") | (s["score"] >= network.threshold))
    return scored.select(scanned.columns[0], kept.alias("secrets"))


def redact(documents: DataFrame, mark: str = "[SECRET]") -> DataFrame:
    """The documents with every secret replaced by ``mark``; overlapping ones share a mark.

    All columns and rows are kept.  Rows find their secrets by their text, so those without a
    ``doc_id``, or with the same one, are cut at their own.  Only texts with secrets are joined, so the
    others stay where they are unless those with secrets are too many to send to every task.
    """
    text = F.col("text")
    same_text = F.struct(F.xxhash64(text).alias("a"), F.xxhash64(F.lit(1), text).alias("b")).alias("_text")
    found = store(_judged(documents, same_text).where(F.size("secrets") > 0), "secrets")
    found = found.groupBy("_text").agg(F.first("secrets").alias("_secrets"))

    def cut(done: Column, secret: Column) -> Column:
        between = F.substring(text, (done["at"] + 1).cast("int"), (secret["start"] - done["at"]).cast("int"))
        written = F.when(secret["start"] < done["at"], done["text"]).otherwise(F.concat(done["text"], between, F.lit(mark)))
        return F.struct(written.alias("text"), F.greatest(done["at"], secret["end"]).alias("at"))

    start = F.struct(F.lit("").alias("text"), F.lit(0).cast("long").alias("at"))
    rest = lambda done: F.concat(done["text"], F.substring(text, (done["at"] + 1).cast("int"), F.char_length(text)))
    joined = documents.withColumn("_text", same_text).join(found, "_text", "left")
    clean = F.when(F.col("_secrets").isNull(), text).otherwise(F.aggregate("_secrets", start, cut, rest))
    return joined.withColumn("text", clean).select(documents.columns)
