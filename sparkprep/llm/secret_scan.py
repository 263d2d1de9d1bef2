"""Secrets in text: known key formats, and strings too random to be words or names.

Candidate strings are searched with a sliding window.  The window's Shannon entropy follows from the
counts of its characters, updated by one character in and one out per step.  A string counts as
secret where some window reaches the threshold of its character class, unless an allow-list pattern
matches the whole string.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkprep.sources.tables import read_table

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                    re.ASCII | re.IGNORECASE)
ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
HEX = re.compile(r"[0-9a-f]{32,}")
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{24,}")

# Character class, and the bits per character from which a window of it counts as random.
CLASSES = ((re.compile(r"[0-9a-fA-F]+"), 3.2), (re.compile(r"[A-Z0-9]+"), 3.7), (re.compile(r".+"), 4.0))
WINDOW = 24
# Strings that are random by design but public, or not random at all.
ALLOWED = (
    r"[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}",  # UUID
    r"[A-Za-z/_=+-]+",  # no digit: words, names, paths and rulers
    r"[0-9/_=+-]+",  # no letter: numbers, dates
    r"([A-Za-z]+[0-9]*[/_-])+[A-Za-z]*[0-9]*",  # identifiers and paths made of words
)
KINDS = ("assign", "access", "hex", "entropy")


def peak_entropy(text: str, window: int = WINDOW) -> float:
    """Highest Shannon entropy, in bits per character, of any window; of the whole text if shorter."""
    window = min(window, len(text))
    if not window:
        return 0.0
    cost = [0.0] + [n * math.log2(n) for n in range(1, window + 1)]
    counts: dict[str, int] = {}
    total = least = 0.0
    for i, c in enumerate(text):
        if i >= window:
            out = text[i - window]
            n = counts[out]
            total += cost[n - 1] - cost[n]
            counts[out] = n - 1
        n = counts.get(c, 0)
        total += cost[n + 1] - cost[n]
        counts[c] = n + 1
        if i == window - 1 or i >= window and total < least:
            least = total
    return math.log2(window) - least / window


def is_random(text: str, allowed: re.Pattern) -> bool:
    """Whether a candidate string reaches its character class's threshold and is not allowed."""
    if allowed.fullmatch(text):
        return False
    return peak_entropy(text) >= next(bits for kind, bits in CLASSES if kind.fullmatch(text))


def _uncovered(candidates: Iterable[re.Match], taken: list[tuple[int, int]]) -> Iterator[tuple[int, int]]:
    """Parts of the candidates outside the spans taken, as far as they fill a window.  Both ascend by start."""
    k = reached = 0  # everything that starts before span k ends at ``reached`` at the latest
    for m in candidates:
        at = m.start()
        while k < len(taken) and taken[k][0] < m.end():
            at = max(at, reached)
            if taken[k][0] - at >= WINDOW:
                yield at, taken[k][0]
            reached = max(reached, taken[k][1])
            k += 1
        at = max(at, reached)
        if m.end() - at >= WINDOW:
            yield at, m.end()


def find_secrets(text: str, allowed: re.Pattern) -> list[tuple[int, int, int]]:
    """(start, kind number, end) of every secret, in code points, by start and then kind."""
    found = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if m.end(2) - m.start(2) >= 8]
    found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)]
    found += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    for a, b in _uncovered(CANDIDATE.finditer(text), sorted((a, b) for a, _, b in found)):
        if is_random(text[a:b], allowed):
            found.append((a, 3, b))
    return sorted(found)


def scan_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 allow: tuple[str, ...] = ALLOWED) -> DataFrame:
    """Secrets of every whole text, as kind:start:end spans in code points with exclusive ends.

    Returns per document: doc_id, n_assign, n_access, n_hex, base_sha256 (digest of the spans of known
    formats) and spans (all of them, with those found by entropy).  Null and empty texts have none; an
    empty table gives an empty result; other columns of ``docs`` are not read.
    """
    def run(batches):
        allowed = re.compile("|".join(f"(?:{p})" for p in allow) or r"(?!)")
        show = lambda spans: ",".join(f"{KINDS[k]}:{a}:{b}" for a, k, b in spans)
        for batch in batches:
            found = [find_secrets(text, allowed) if text else [] for text in batch["text"].to_pylist()]
            counts = [pa.array([sum(k == kind for _, k, _ in x) for x in found], pa.int64()) for kind in range(3)]
            base = [hashlib.sha256(show([s for s in x if s[1] < 3]).encode()).hexdigest() for x in found]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], *counts, pa.array(base, pa.string()), pa.array(map(show, found), pa.string())],
                ["doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans"])

    return (docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
                .mapInArrow(run, "doc_id long, n_assign long, n_access long, n_hex long, base_sha256 string,"
                                 " spans string"))


def redact_secrets(text: pa.Array, allow: tuple[str, ...] = ALLOWED, mark: str = "[secret]") -> pa.Array:
    """The texts with each secret replaced by a mark; overlapping spans get one."""
    allowed, out = re.compile("|".join(f"(?:{p})" for p in allow) or r"(?!)"), []
    for value in text.to_pylist():
        spans = find_secrets(value, allowed) if value else []
        if spans:
            parts, at = [], 0
            for start, _, end in spans:
                if start >= at:
                    parts += [value[at:start], mark]
                at = max(at, end)
            value = "".join([*parts, value[at:]])
        out.append(value)
    return pa.array(out, pa.string())


def scan_document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in the documents table."""
    return scan_secrets(read_table(spark, tables_dir, "documents"))
