"""Find secrets in texts: an inverted index of trigrams decides which rules run where.

Running every regular expression over every text costs rules times bytes.  Most
rules cannot match without certain letters in a row, so each expression is
turned into a Boolean query over trigrams: what every match must contain.  As
texts stream through a task, each run of them is indexed by the trigrams that
the queries name; the postings are intersected and united as the queries say,
and an expression runs only over the texts that remain.  A rule without
mandatory trigrams runs over every text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import product
from re import _constants as op
from re import _parser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.llm.text import LOWER, RUN_BYTES, runs, text_buffer

# Strings that a piece of an expression may stand for before it is taken as unknown text.
MOST_STRINGS = 64
ANY = frozenset([frozenset()])  # the query that every text meets


@dataclass(frozen=True)
class Rule:
    """An expression whose matches are secrets where ``group`` has at least ``least`` characters.

    Matches are found from left to right without overlap, and short ones are
    dropped afterwards.  ``(?i:...)`` folds ASCII letters alone.
    """

    kind: str
    pattern: str
    group: int = 0
    least: int = 0


# Assignments, cloud access keys and long hexadecimal runs.
GENERAL_RULES = (
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 18),
    Rule("hex", r"[0-9a-f]+", 0, 16),
)
# Tokens that their issuers mark by a prefix, key files, and passwords within addresses.
ISSUER_RULES = (
    Rule("private_key", r"-----BEGIN (?:[A-Z]+ )*PRIVATE KEY-----"),
    Rule("github", r"(?:gh[opsur]_[A-Za-z0-9]{36}|github_pat_[A-Za-z0-9_]{22,})"),
    Rule("slack", r"xox[abeoprs]-[A-Za-z0-9-]{10,}"),
    Rule("google", r"AIza[A-Za-z0-9_-]{35}"),
    Rule("stripe", r"[rs]k_live_[A-Za-z0-9]{16,}"),
    Rule("jwt", r"(?<![A-Za-z0-9_-])eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]+"),
    Rule("url_password", r"://[^\s/:@]{1,64}:[^\s/:@]{3,64}@"),
)


def either(*queries: frozenset) -> frozenset:
    """One of the queries holds.  A query is a set of alternatives, each a set of trigrams that occur together."""
    return ANY if any(frozenset() in q for q in queries) else frozenset().union(*queries)


def together(a: frozenset, b: frozenset) -> frozenset:
    """Both queries hold; of too many alternatives only one side is asked, which finds more texts, never fewer."""
    return frozenset(x | y for x, y in product(a, b)) if len(a) * len(b) <= MOST_STRINGS else min(a, b, key=len)


def trigrams(strings: frozenset) -> frozenset:
    """The query of a text that contains one of the strings."""
    cut = lambda s: frozenset(s[i : i + 3] for i in range(len(s) - 2))
    return either(*(frozenset([cut(s)]) for s in strings))


def _strings(node) -> frozenset | None:
    """All byte strings, in lower case, that one piece of an expression matches; None where there are too many."""
    kind, value = node
    if kind is op.LITERAL:
        return frozenset([_lower(chr(value))])
    if kind is op.IN and value[0][0] is not op.NEGATE:
        found = set()
        for k, v in value:
            if k is op.CATEGORY or k is op.RANGE and v[1] - v[0] >= MOST_STRINGS:
                return None
            found |= {_lower(chr(c)) for c in (range(v[0], v[1] + 1) if k is op.RANGE else [v])}
        return frozenset(found) if len(found) <= MOST_STRINGS else None
    if kind is op.SUBPATTERN:
        return _joined(value[3])
    if kind is op.BRANCH:
        each = [_joined(branch) for branch in value[1]]
        return None if None in each else frozenset().union(*each)
    if kind in (op.MAX_REPEAT, op.MIN_REPEAT) and value[1] <= 3:
        once, found = _joined(value[2]), frozenset()
        for n in range(value[0], value[1] + 1) if once is not None else ():
            found |= frozenset(b"".join(p) for p in product(once, repeat=n))
        return found if once is not None and len(found) <= MOST_STRINGS else None
    return frozenset([b""]) if kind is op.AT else None


def _joined(nodes) -> frozenset | None:
    out = frozenset([b""])
    for node in nodes:
        more = _strings(node)
        if more is None or len(out) * len(more) > MOST_STRINGS:
            return None
        out = frozenset(a + b for a, b in product(out, more))
    return out


def _lower(text: str) -> bytes:
    return text.encode("utf-8", "surrogatepass").translate(LOWER.tobytes())


def trigram_query(pattern: str) -> frozenset:
    """What every match of ``pattern`` contains: alternatives of trigrams, in lower-case UTF-8 bytes."""

    def ask(nodes) -> frozenset:
        query, known = ANY, frozenset([b""])
        for node in [*nodes, None]:
            more = None if node is None else _strings(node)
            if more is not None and len(known) * len(more) <= MOST_STRINGS:
                known = frozenset(a + b for a, b in product(known, more))
                continue
            query, known = together(query, trigrams(known)), more or frozenset([b""])
            if node is not None and more is None:
                kind, value = node
                if kind is op.SUBPATTERN:
                    query = together(query, ask(value[3]))
                elif kind is op.BRANCH:
                    query = together(query, either(*map(ask, value[1])))
                elif kind in (op.MAX_REPEAT, op.MIN_REPEAT) and value[0]:
                    query = together(query, ask(value[2]))
        return query

    query = ask(_parser.parse(pattern, re.ASCII))
    return frozenset(every for every in query if not any(fewer < every for fewer in query))


class Index:
    """Postings of the wanted trigrams over one run of texts."""

    def __init__(self, texts: pa.Array, slots: np.ndarray, wanted: dict[bytes, int]):
        data, offsets = text_buffer(texts)
        found = [np.zeros((0, 2), np.int64)]
        for start in range(0, len(data), RUN_BYTES):  # a very long text comes in several pieces
            piece = LOWER[data[start : start + RUN_BYTES + 2]].astype(np.uint32)
            slot = slots[(piece[:-2] << 16) | (piece[1:-1] << 8) | piece[2:]]
            at = np.flatnonzero(slot)
            text = np.searchsorted(offsets, start + at, side="right") - 1
            within = start + at + 3 <= offsets[text + 1]
            found.append(np.unique(np.c_[slot[at], text][within], axis=0))
        found = np.unique(np.concatenate(found), axis=0)
        edges = np.searchsorted(found[:, 0], np.arange(1, len(wanted) + 2))
        self.all = np.arange(len(texts))
        self.postings = {t: found[edges[k - 1] : edges[k], 1] for t, k in wanted.items()}

    def texts(self, query: frozenset) -> np.ndarray:
        """The numbers of the texts that meet a query."""
        if query == ANY:
            return self.all
        meet = lambda a, b: np.intersect1d(a, b, assume_unique=True)
        return reduce(np.union1d, (reduce(meet, (self.postings[t] for t in every)) for every in query))


def find_secrets(docs: DataFrame, rules: Sequence[Rule] = GENERAL_RULES + ISSUER_RULES) -> DataFrame:
    """``(doc_id, spans)`` of every row of ``docs(doc_id, text)``, ``spans`` an array of ``(kind, start, end)``.

    Positions count characters from 0 and ``end`` is exclusive.  Spans are in
    order of their start, then of the rules; those of different rules may
    overlap.  Null and empty texts have none.  Repeated rows stay, and other
    columns are ignored.
    """
    queries = [trigram_query(r.pattern) for r in rules]
    wanted = {t: k for k, t in enumerate(sorted({t for q in queries for every in q for t in every}), 1)}

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compiled = [re.compile(r.pattern, re.ASCII) for r in rules]
        slots = np.zeros(1 << 24, np.uint16)
        for t, k in wanted.items():
            slots[int.from_bytes(t)] = k
        for batch in batches:
            for part in runs(batch, "text"):
                texts = part.column("text")
                index, spans = Index(texts, slots, wanted), [[] for _ in range(len(texts))]
                held: dict[int, str] = {}
                for order, (rule, expression, query) in enumerate(zip(rules, compiled, queries)):
                    for i in index.texts(query).tolist():
                        text = held[i] = held.get(i) or texts[i].as_py() or ""
                        for m in expression.finditer(text):
                            if m.end(rule.group) - m.start(rule.group) >= rule.least:
                                spans[i].append((m.start(), order, m.end()))
                rows = [[{"kind": rules[k].kind, "start": a, "end": b} for a, k, b in sorted(s)] for s in spans]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(rows, SPANS)], ["doc_id", "spans"])

    kept = docs.select("doc_id", "text")
    return kept.mapInArrow(search, f"doc_id {kept.schema['doc_id'].dataType.simpleString()}, spans array<struct<kind:string,start:long,end:long>>")


SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))


def secret_spans(spark: SparkSession, data: str) -> DataFrame:
    """Count the general kinds of secrets in all documents and list every span, with a digest of the general ones."""
    found = find_secrets(spark.read.parquet(f"{data}/documents.parquet"))
    general = [r.kind for r in GENERAL_RULES]
    written = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    return found.select(
        "doc_id",
        *[F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}") for kind in general],
        F.sha2(written(F.filter("spans", lambda s: s["kind"].isin(general))), 256).alias("base_sha256"),
        written(F.col("spans")).alias("spans"),
    )
