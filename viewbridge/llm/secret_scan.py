"""Finding credentials in texts.

One pass of an Aho-Corasick automaton finds the keywords that a credential
starts with; regular expressions are tried only there, anchored at the hit.
Kinds whose tokens carry a checksum are reported only if it is right, which
rules out look-alikes. Long hexadecimal strings have no keyword and are
searched for directly.
"""

from __future__ import annotations

import functools
import re
import zlib

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from viewbridge.sources.lake import read_table

ASSIGNMENT = re.compile(r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                        re.ASCII)
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]+")
HEX_STRING = re.compile(r"[0-9a-f]{24,}")
#: Thirty random characters and six of checksum behind the issuer's prefix.
CHECKED_TOKEN = re.compile(r"(?:gh[pousr]|npm)_([A-Za-z0-9]{30})([A-Za-z0-9]{6})(?![A-Za-z0-9])")
MIN_VALUE, MIN_ACCESS_KEY = 6, 20
BASE_KINDS = ("assign", "access", "hex")
KINDS = (*BASE_KINDS, "checked")
KEYWORDS = {"password": "assign", "passwd": "assign", "secret": "assign", "token": "assign", "apikey": "assign",
            "api_key": "assign", "akia": "access", "ghp_": "checked", "gho_": "checked", "ghu_": "checked",
            "ghs_": "checked", "ghr_": "checked", "npm_": "checked"}
BASE62 = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"
ASCII_LOWER = {upper: upper + 32 for upper in range(ord("A"), ord("Z") + 1)}

Span = tuple[int, int, int]  # start, place of the kind in KINDS, end


@functools.cache
def keyword_automaton() -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for keyword, kind in KEYWORDS.items():
        automaton.add_word(keyword, (len(keyword), kind))
    automaton.make_automaton()
    return automaton


def checksum(value: str) -> str:
    """CRC-32 of the text as six base-62 digits."""
    rest, digits = zlib.crc32(value.encode()), ""
    for _ in range(6):
        rest, digit = divmod(rest, 62)
        digits = BASE62[digit] + digits
    return digits


def match_end(kind: str, text: str, start: int) -> tuple[int, bool] | None:
    """Where the credential that starts here ends and whether it holds; None if none starts here."""
    if kind == "assign":
        found = ASSIGNMENT.match(text, start)
        return found and (found.end(), len(found[1]) >= MIN_VALUE)
    if kind == "access":
        found = ACCESS_KEY.match(text, start)
        return found and (found.end(), found.end() - start >= MIN_ACCESS_KEY)
    found = CHECKED_TOKEN.match(text, start)
    return found and (found.end(), checksum(found[1]) == found[2])


def find_secrets(text: str | None) -> list[Span]:
    """All credentials in order of start and kind; those of one kind never overlap."""
    if not text:
        return []
    lowered = text.lower()
    if len(lowered) != len(text):  # a few letters grow in lower case
        lowered = text.translate(ASCII_LOWER)
    spans = [(m.start(), KINDS.index("hex"), m.end()) for m in HEX_STRING.finditer(text)]
    free = dict.fromkeys(KINDS, 0)  # where the next match of each kind may start
    for last, (length, kind) in keyword_automaton().iter(lowered):
        start = last - length + 1
        if start >= free[kind] and (found := match_end(kind, text, start)):
            free[kind], holds = found
            if holds:
                spans.append((start, KINDS.index(kind), free[kind]))
    return sorted(spans)


def secret_spans(text: Column | str) -> Column:
    """Array of (kind, start, end) per text, in code points with the end excluded; empty for null."""
    @F.arrow_udf("array<struct<kind: string, start: int, end: int>>")
    def scan(texts: pa.Array) -> pa.Array:
        found = [[{"kind": KINDS[kind], "start": start, "end": end} for start, kind, end in find_secrets(text)]
                 for text in texts.to_pylist()]
        return pa.array(found, pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])))

    return scan(text)


def secrets_job(spark: SparkSession, root: str) -> DataFrame:
    """Credentials of every document: counts per kind, all spans, and a hash of those without checksum."""
    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return (read_table(spark, root, "documents").select("doc_id", secret_spans("text").alias("found"))
            .select("doc_id", *map(count, BASE_KINDS),
                    F.sha2(listed(F.filter("found", lambda s: s["kind"].isin(*BASE_KINDS))), 256).alias("base_sha256"),
                    listed(F.col("found")).alias("spans")))
