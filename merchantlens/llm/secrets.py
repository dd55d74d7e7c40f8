"""Secret scanning: keyword prefilter, anchored patterns near the hits, checksum validation.

One Aho-Corasick automaton finds every keyword of every rule in a single pass.
A rule's pattern is only tried where its keyword was hit.  Token formats that
carry their own checksum are reported only if the checksum is right.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Callable
from dataclasses import dataclass

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructType

from merchantlens.llm.common import read_table

BASE62 = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"

SPANS = ArrayType(StructType().add("kind", StringType()).add("start", IntegerType()).add("stop", IntegerType()))

# Every character as the class that matters for long hexadecimal runs.
_HEX_RUNS = bytes(120 if chr(b) in "0123456789abcdef" else 32 for b in range(256))


def crc32_base62(token: str) -> bool:
    """Whether the last six characters are the base-62 CRC-32 of what lies between the prefix and them."""
    body, check = token[token.index("_") + 1:-6], token[-6:]
    value, digits = zlib.crc32(body.encode()), ""
    for _ in range(6):
        value, digit = divmod(value, 62)
        digits = BASE62[digit] + digits
    return digits == check


@dataclass(frozen=True)
class Rule:
    """A kind of secret: keywords to look for, the pattern anchored at a keyword, and a test of the match."""

    kind: str
    keywords: tuple[str, ...]
    pattern: re.Pattern
    valid: Callable[[re.Match], bool]


# In the order in which spans that start together are listed.
RULES = (
    Rule("assign", ("password", "passwd", "secret", "token", "api_key", "apikey"),
         re.compile(r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A),
         lambda m: len(m[2]) >= 8),
    Rule("access", ("akia",), re.compile("AKIA[A-Z0-9]+"), lambda m: len(m[0]) >= 16),
    Rule("hex", ("x" * 32,), re.compile("[0-9a-f]+"), lambda m: len(m[0]) >= 32),
    # access tokens of code hosts and package registries: prefix, 30 characters, 6 checksum characters
    Rule("checked", ("ghp_", "gho_", "ghu_", "ghs_", "ghr_", "npm_"),
         re.compile(r"(?:gh[pousr]|npm)_[A-Za-z0-9]{36}(?![A-Za-z0-9])"), lambda m: crc32_base62(m[0])),
)


def _automaton() -> ahocorasick.Automaton:
    words = ahocorasick.Automaton()
    for number, rule in enumerate(RULES):
        if rule.kind != "hex":
            for word in rule.keywords:
                words.add_word(word, (number, len(word)))
    words.make_automaton()
    return words


_KEYWORDS = _automaton()


def find_secrets(text: str | None) -> list[tuple[str, int, int]]:
    """(kind, start, end) of every secret in code points, by start, then kind in the order of ``RULES``.

    Matches of one kind are leftmost and don't overlap; a match that fails its test
    is dropped and still hides what it covers.  Kinds may overlap each other.
    """
    if not text:
        return []
    raw = text.encode()
    hits = [(number, end + 1 - length) for end, (number, length) in _KEYWORDS.iter(raw.lower().decode())]
    # a hexadecimal run has no keyword of its own: its keyword is 32 characters of the right class
    if RULES[2].keywords[0].encode() in (classes := raw.translate(_HEX_RUNS)):
        at = start = 0  # of the run before, in bytes and in code points
        for run in re.finditer(rb"x{32,}", classes):
            start += len(raw[at:run.start()].decode())
            at = run.start()
            hits.append((2, start))
    found, ends = [], [0] * len(RULES)
    for number, start in sorted(hits):
        if start >= ends[number] and (match := RULES[number].pattern.match(text, start)):
            ends[number] = match.end()
            if RULES[number].valid(match):
                found.append((start, number, match.end()))
    return [(RULES[number].kind, start, end) for start, number, end in sorted(found)]


@arrow_udf(SPANS)
def secrets_column(texts: pa.Array) -> pa.Array:
    """Column of the secrets of a text column; null and empty texts have none."""
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("stop", pa.int32())]))
    return pa.array([[{"kind": k, "start": s, "stop": e} for k, s, e in find_secrets(t.as_py())] for t in texts], kind)


def joined_spans(spans):
    """``kind:start:stop`` of an array of spans, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["stop"])), ",")


def count_of(spans: str, kind: str):
    """Number of spans of one kind."""
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def document_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Secrets of every document: counts per kind, all spans, and a digest of the spans that need no checksum."""
    found = read_table(spark, sf_dir, "documents").select("doc_id", secrets_column("text").alias("found"))
    count = [count_of("found", rule.kind).alias(f"n_{rule.kind}") for rule in RULES]
    base = F.filter("found", lambda s: s["kind"] != "checked")
    return found.select("doc_id", *count[:3], F.sha2(joined_spans(base), 256).alias("base_sha256"),
                        joined_spans(F.col("found")).alias("spans"), count[3])
