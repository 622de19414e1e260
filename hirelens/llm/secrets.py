"""Find credentials in texts by regular expressions behind a trigram index.

For each rule, the trigrams that any match must contain are read off its expression
as a Boolean query. Each slice of documents gets an inverted index of those trigrams;
intersecting and uniting postings leaves the documents in which the expression is
worth running. A rule without mandatory trigrams reads every document.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import cached_property
from re import _constants as op
from re import _parser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelens.llm.batches import slices, text_bytes


@dataclass(frozen=True)
class Rule:
    """``pattern`` matches ASCII; matches whose ``group`` is under ``least`` characters are dropped."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 0

    @cached_property
    def compiled(self) -> re.Pattern:
        return re.compile(self.pattern, re.ASCII)


RULES = (
    Rule(
        "assign",
        r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        least=6,
    ),
    Rule("access", r"AKIA[A-Z0-9]+", least=20),
    Rule("hex", r"[0-9a-f]{24,}"),
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]+"),
    Rule("code_host", r"gh[opsu]_[A-Za-z0-9]{36}|github_pat_[A-Za-z0-9_]{22,}"),
    Rule("chat_bot", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("cloud_key", r"AIza[A-Za-z0-9_-]{35}"),
    Rule("url_password", r"[a-z][a-z0-9+.-]{0,30}://[^\s:/@]+:[^\s:/@]+@"),
)

#: A query is a trigram, ("and", queries) or ("or", queries); ("and", []) holds for every text.
ANY = ("and", [])


def trigram_query(pattern: str):
    """What trigrams, in lower case, a text must hold for ``pattern`` to match somewhere."""

    def runs(items) -> list:
        """Queries that all hold for a sequence; literals in a row are read together."""
        found, literal = [], ""
        for code, value in [*items, (None, None)]:
            if code is op.LITERAL and value < 128:
                literal += chr(value).lower()
                continue
            found += [literal[i : i + 3] for i in range(len(literal) - 2)]
            literal = ""
            if code is op.SUBPATTERN:
                found += runs(value[3])
            elif code is op.BRANCH:
                choices = [("and", runs(choice)) for choice in value[1]]
                if ANY not in choices:
                    found.append(("or", choices))
            elif code in (op.MAX_REPEAT, op.MIN_REPEAT) and value[0] > 0:
                found += runs(value[2])
        return found

    return ("and", runs(_parser.parse(pattern)))


def trigrams(query) -> set[str]:
    return {query} if isinstance(query, str) else set().union(*map(trigrams, query[1]))


class PostingLists:
    """For each wanted trigram, the numbers of the texts that hold it."""

    def __init__(self, texts: pa.Array, wanted: list[str]):
        data, ends = text_bytes(texts)
        self.every = np.arange(len(texts))
        self.lists = dict.fromkeys(wanted, self.every[:0])
        if data.size < 3:
            return
        lower = np.where((data >= 65) & (data <= 90), data + 32, data).astype(np.uint8)
        table = np.zeros(1 << 24, np.uint8)
        codes = np.array([int.from_bytes(t.encode(), "big") for t in wanted])
        table[codes] = np.arange(1, len(wanted) + 1)
        found = table[(lower[:-2].astype(np.int32) << 16) | (lower[1:-1].astype(np.int32) << 8) | lower[2:]]
        at = np.flatnonzero(found)
        text, which = np.searchsorted(ends, at, side="right"), found[at]
        for number, trigram in enumerate(wanted, 1):
            self.lists[trigram] = np.unique(text[which == number])

    def matching(self, query) -> np.ndarray:
        if isinstance(query, str):
            return self.lists[query]
        how, parts = query
        found = self.every if how == "and" else self.every[:0]
        for part in parts:
            found = (np.intersect1d if how == "and" else np.union1d)(found, self.matching(part))
        return found


def find_spans(texts: pa.Array, rules: tuple[Rule, ...]) -> list[list[dict]]:
    """The spans of each text by start, then in the order of ``rules``."""
    queries = [trigram_query(rule.pattern) for rule in rules]
    postings = PostingLists(texts, sorted(set().union(*map(trigrams, queries))))
    values, spans = texts.to_pylist(), [[] for _ in range(len(texts))]
    for rule, query in zip(rules, queries):
        for number in postings.matching(query).tolist():
            for match in rule.compiled.finditer(values[number] or ""):
                if len(match[rule.group]) >= rule.least:
                    spans[number].append({"kind": rule.kind, "start": match.start(), "end": match.end()})
    for found in spans:
        found.sort(key=lambda span: span["start"])
    return spans


def scan(docs: DataFrame, id: str = "doc_id", text: str = "text", rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """One row for each row of ``docs``: the id and ``spans``, an array of kind, start and end.

    Positions count code points, the end is exclusive. Matches of one rule do not
    overlap. Null and empty texts have no spans; repeated rows and null ids are
    scanned like others; other columns play no part.
    """
    kind = dict(docs.dtypes)[id]
    span = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    def search(batches):
        for part in slices(batches, "text"):
            found = pa.array(find_spans(part.column("text"), rules), span)
            yield pa.RecordBatch.from_arrays([part.column("id"), found], ["id", "spans"])

    rows = docs.select(F.col(id).alias("id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    found = rows.mapInArrow(search, f"id {kind}, spans array<struct<kind:string,start:long,end:long>>")
    return found.withColumnRenamed("id", id)
