"""Credentials in texts: known forms and strings too random to be words.

Known forms are found by pattern.  Besides them, every long run of token
characters is a candidate: a window slides over each stretch of it that keeps
to one character class, its Shannon entropy is kept up from running counts,
and windows at or above the class's limit mark a secret unless an allow-list
entry covers the candidate.
"""

from __future__ import annotations

import math
import re

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Kinds in the order in which equal starts are listed.
KINDS = ("assign", "access", "hex", "entropy")
ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
# Runs are taken whole, so asking for the least length finds the same ones as dropping short runs afterwards.
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")

CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{20,}")
#: Character classes: pattern of a stretch, what it must contain, and the least entropy of a window in bits.
CLASSES = (
    (re.compile(r"[0-9A-Fa-f]{20,}"), (re.compile("[0-9]"), re.compile("[A-Fa-f]")), 3.0),
    # In one letter case, nearly all random strings of 32 characters reach 3.5; in documentation, only some words run together do.
    (re.compile(r"[a-z0-9]{20,}"), (re.compile("[0-9]"), re.compile("[a-z]")), 3.5),
    (re.compile(r"[A-Z0-9]{20,}"), (re.compile("[0-9]"), re.compile("[A-Z]")), 3.5),
    (re.compile(r"[A-Za-z0-9]{20,}"), (re.compile("[0-9]"), re.compile("[a-z]"), re.compile("[A-Z]")), 3.7),
    (re.compile(r"[A-Za-z0-9+/_=-]{20,}"), (re.compile("[0-9]"), re.compile("[a-z]"), re.compile("[A-Z]")), 3.9),
)
WINDOW = 20
#: Harmless strings that look random: placeholders, UUIDs, and integrity digests named as such.
ALLOWED = (
    r"(?i:.*(example|placeholder|changeme|your[_-]?(key|token|secret)).*)",
    r"(?i:[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12})",
    r"sha(256|384|512)-[A-Za-z0-9+/=]+",
)

SPANS = "array<struct<kind:string,start:int,end:int>>"


def random_stretches(text: str, window: int, limit: float):
    """Merged stretches covered by windows whose entropy reaches the limit.

    The entropy of a window of w characters is log2(w) - sum(c log2 c) / w over
    its character counts c; moving on by one changes two counts.
    """
    weight = [0.0] + [c * math.log2(c) for c in range(1, window + 1)]
    most = (math.log2(window) - limit) * window + 1e-9
    counts: dict[str, int] = {}
    total, start, end = 0.0, -1, -1
    for at, char in enumerate(text):
        if at >= window:
            gone = counts[text[at - window]]
            total -= weight[gone] - weight[gone - 1]
            counts[text[at - window]] = gone - 1
        count = counts.get(char, 0)
        total += weight[count + 1] - weight[count]
        counts[char] = count + 1
        if at >= window - 1 and total <= most:
            if start < 0 or at - window + 1 > end:
                if start >= 0:
                    yield start, end
                start = at - window + 1
            end = at + 1
    if start >= 0:
        yield start, end


def scan_text(text: str, allowed: re.Pattern, window: int = WINDOW) -> list[tuple[int, int, int]]:
    """(start, kind number, end) of all secrets of a text, sorted."""
    found = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if m.end(2) - m.start(2) >= 6]
    found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)]
    found += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    for run in CANDIDATE.finditer(text):
        candidate = run[0]
        if allowed.fullmatch(candidate):
            continue
        spans = set()
        for stretch, needs, limit in CLASSES:
            for part in stretch.finditer(candidate):
                if all(need.search(part[0]) for need in needs):
                    base = run.start() + part.start()
                    spans |= {(base + a, base + b) for a, b in random_stretches(part[0], window, limit)}
        reach = -1
        for start, end in sorted(spans, key=lambda s: (s[0], -s[1])):
            if end > reach:
                found.append((start, 3, end))
            reach = max(reach, end)
    return sorted(found)


def _scan(allowed: str, window: int):
    def run(batches):
        allow = re.compile(allowed)
        for batch in batches:
            spans = [
                [{"kind": KINDS[k], "start": a, "end": b} for a, k, b in scan_text(text.as_py() or "", allow, window)]
                for text in batch.column(1)
            ]
            kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(spans, kind)], names=[*batch.schema.names, "secrets"])

    return run


def find_secrets(documents: DataFrame, allowed: tuple[str, ...] = ALLOWED, window: int = WINDOW) -> DataFrame:
    """``doc_id``, ``text`` and ``secrets``: kind, start and end (code points, end exclusive) in order of start.

    ``allowed`` holds patterns; a candidate that one of them matches whole is
    no entropy finding.  Known forms are reported whatever the allow-list
    says, and entropy findings also where they overlap a known form.  A null or
    empty text has no secrets; repeated rows are scanned one by one.
    """
    docs = documents.select("doc_id", F.col("text").cast("string").alias("text"))
    given = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    harmless = "|".join(f"(?:{a})" for a in allowed) or r"(?!)"
    return docs.mapInArrow(_scan(harmless, window), f"{given}, secrets {SPANS}")


def merged_spans(secrets: str = "secrets"):
    """The findings as sorted spans without overlaps, whatever their kind."""
    return F.expr(
        f"aggregate({secrets}, cast(array() as array<struct<start:int,end:int>>), (done, x) -> "
        "if(size(done) > 0 and x.start <= element_at(done, -1).end, "
        "concat(slice(done, 1, size(done) - 1), array(named_struct('start', element_at(done, -1).start, "
        "'end', greatest(element_at(done, -1).end, x.end)))), "
        "concat(done, array(named_struct('start', x.start, 'end', x.end)))))"
    )
