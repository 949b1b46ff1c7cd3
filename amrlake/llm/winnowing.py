"""Document fingerprints by winnowing: positions and hashes that shared passages must share.

Every run of ``gram`` characters gets a rolling hash.  In each window of ``window`` hashes
the smallest is chosen, the rightmost one on ties, and kept with its position.  Two texts
that share a passage of ``gram + window - 1`` characters therefore share a chosen hash, and
its positions tell where the passage lies.  Nothing shorter than ``gram`` is ever matched,
except that a text shorter than a gram is hashed as a whole.  The window of a short text is a
quarter of its hashes, so that it keeps enough of them to be compared by.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

GRAM = 16
WINDOW = 8
_BASE = 0x9E3779B97F4A7C15
_WRAP = (1 << 64) - 1


def rolling_hashes(codes: np.ndarray, gram: int) -> np.ndarray:
    """A 32-bit hash of every ``gram`` consecutive codes.

    Hashes of one code are joined to hashes of two, four and so on; joining x to the y that
    follows it gives ``x * base**len(y) + y``.
    """
    part, size = codes.astype(np.uint64) + np.uint64(1), 1
    total, covered = None, 0
    while True:
        factor = np.uint64(pow(_BASE, size, _WRAP + 1))
        if gram & size:
            total = part if total is None else total[: len(part) - covered] * factor + part[covered:]
            covered += size
        if covered == gram:
            break
        part = part[:-size] * factor + part[size:]
        size *= 2
    total = total[: len(codes) - gram + 1]
    total = (total ^ (total >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return (total >> np.uint64(32)).astype(np.uint32)


def chosen_hashes(text: str | None, gram: int = GRAM, window: int = WINDOW) -> tuple[np.ndarray, np.ndarray]:
    """The chosen hashes of a text in order, and their positions; none for NULL and empty text."""
    if not text:
        return np.zeros(0, np.uint32), np.zeros(0, np.int64)
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype="<u4")
    hashes = rolling_hashes(codes, min(gram, len(codes)))
    last = np.uint64(0xFFFFFFFF)
    # The position counts down, so that of equal hashes the rightmost is smallest.
    least = (hashes.astype(np.uint64) << np.uint64(32)) | (last - np.arange(len(hashes), dtype=np.uint64))
    width, size = min(window, max(1, len(hashes) // 4)), 1
    while 2 * size <= width:
        least = np.minimum(least[:-size], least[size:])
        size *= 2
    if size < width:
        least = np.minimum(least[: size - width], least[width - size :])
    picked = least[np.append(True, least[1:] != least[:-1])]
    return (picked >> np.uint64(32)).astype(np.uint32), (last - (picked & last)).astype(np.int64)


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Share of distinct hashes that two texts have in common; 1 for two empty ones."""
    a, b = np.unique(a), np.unique(b)
    both = len(np.intersect1d(a, b, assume_unique=True))
    either = len(a) + len(b) - both
    return both / either if either else 1.0


def _written(hashes: np.ndarray) -> str:
    """Eight hex digits per hash, in text order."""
    return hashes.astype(">u4").tobytes().hex()


def compare_versions(rows: DataFrame) -> DataFrame:
    """Fingerprints of ``text`` and ``edited_text``, and how like ``text`` those of both others are.

    Takes ``doc_id``, ``text``, ``edited_text`` and ``next_text``, NULL counting as empty.
    Returns ``doc_id``, ``n_chars``, ``edited_sha256``, ``fingerprint``, ``positions``,
    ``edited_fingerprint``, ``near_edited`` and ``near_next``.
    """

    # Texts are read from the batch one by one, and only results are kept: three texts a row are large.
    @F.arrow_udf(
        "fingerprint string, positions array<bigint>, edited_fingerprint string, near_edited double, near_next double"
    )
    def compare(texts: pa.Array, edited_texts: pa.Array, next_texts: pa.Array) -> pa.Array:
        prints, places, edited_prints, near_edited, near_next = [], [], [], [], []
        for versions in zip(texts, edited_texts, next_texts):
            (own, positions), (edited, _), (following, _) = (chosen_hashes(t.as_py()) for t in versions)
            prints.append(_written(own))
            places.append(positions)
            edited_prints.append(_written(edited))
            near_edited.append(likeness(own, edited))
            near_next.append(likeness(own, following))
        return pa.StructArray.from_arrays(
            [
                pa.array(prints, pa.string()),
                pa.array(places, pa.list_(pa.int64())),
                pa.array(edited_prints, pa.string()),
                pa.array(near_edited, pa.float64()),
                pa.array(near_next, pa.float64()),
            ],
            ["fingerprint", "positions", "edited_fingerprint", "near_edited", "near_next"],
        )

    return rows.select(
        "doc_id",
        F.coalesce(F.char_length("text"), F.lit(0)).cast("long").alias("n_chars"),
        F.sha2(F.coalesce("edited_text", F.lit("")), 256).alias("edited_sha256"),
        compare("text", "edited_text", "next_text").alias("found"),
    ).select("doc_id", "n_chars", "edited_sha256", "found.*")
