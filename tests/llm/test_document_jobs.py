"""The document jobs, every column of their results, against plain Python on small tables built here."""

import hashlib
import math
import random
import re
from collections import Counter, defaultdict
from zlib import crc32

import pytest
from xxhash import xxh64_intdigest

from viewbridge.llm import line_dedup, resampling, secret_scan, simhash

LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
WORDS = "the of and River stone walks É quiet-morning letter, under seven 漢字 window it's x2".split()


def prose(seed, n):
    rng = random.Random(seed)
    return "".join(rng.choice(WORDS) + rng.choice([" ", " ", "  ", "\t", "\n"]) for _ in range(n))


# Made up for the tests: none of these strings is a working credential.
CREDENTIALS = ["password = hunter22x", "API_KEY: 'abcDEF123456'", "AKIA" + "A1B2" * 5, "AKIASHORT", "0123456789abcdef" * 2,
               'token="ab"', "secret=" + "ab12" * 8, "passwd:x\napikey=:longer-value=="]


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """A folder with ``documents`` and ``benchmark``, and the documents' texts by id."""
    rng, folder = random.Random(5), str(tmp_path_factory.mktemp("tables"))
    texts = {i: prose(i % 37, rng.choice([3, 18, 19, 20, 21, 60])) for i in range(120)}
    texts |= {i: f"Own line {i}\n  Shared LINE\t\n\nshared line\n{prose(i, 30)}\n{rng.choice(CREDENTIALS)} end"
              for i in range(200, 215)}
    texts |= {300: None, 301: "", 302: " \n\t\n", 303: prose(1, 20_000), 304: "!?", 305: " ".join(CREDENTIALS),
              306: prose(99, 400), 307: prose(99, 400) + "one"}
    rows = [(i, text, "en", "made up", None if text is None else len(text)) for i, text in texts.items()]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    docs.repartition(5).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, prose(7, 200)), (2, None), (3, "stone stone")], "item_id long, text string").write.parquet(
        f"{folder}/benchmark.parquet")
    return folder, texts


def test_repeated_lines(spark, tables):
    folder, texts = tables
    lines = {i: (text or "").split("\n") for i, text in texts.items()}
    key = lambda line: line.strip(" \t\n\x0b\f\r").translate(LOWER)
    found = Counter(k for own in lines.values() for k in {*map(key, own)} if k)
    want = set()
    for i, own in lines.items():
        kept = [line for line in own if found[key(line)] < 10]
        want.add((i, len(own), len(own) - len(kept), hashlib.sha256("\n".join(kept).encode()).hexdigest()))
    got = line_dedup.repeated_lines_job(spark, folder).select("doc_id", "n_lines", "n_dropped", "kept_sha256")
    assert {tuple(r) for r in got.collect()} == want


def test_near_duplicates(spark, tables):
    folder, texts = tables
    prints = {}
    for i, text in texts.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
        shingles = [" ".join(words[k:k + 4]) for k in range(max(1, len(words) - 3))] if words else []
        hashes = [xxh64_intdigest(s.encode(), 42) for s in shingles]
        prints[i] = sum((2 * sum(h >> bit & 1 for h in hashes) > len(hashes)) << bit for bit in range(64))
    group = {i: i for i in texts}
    for _ in texts:
        new = {i: min(group[j] for j in texts if (prints[i] ^ prints[j]).bit_count() <= 4) for i in texts}
        if new == group:
            break
        group = new
    got = simhash.near_duplicates_job(spark, folder).select("doc_id", "fingerprint", "component_id")
    assert {tuple(r) for r in got.collect()} == {(i, f"{prints[i]:016x}", group[i]) for i in texts}


def test_secrets(spark, tables):
    folder, texts = tables
    kinds = {"assign": (r"""(?i:(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+))""",
                        lambda m: len(m[2]) >= 6),
             "access": ("AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 20), "hex": ("[0-9a-f]+", lambda m: len(m[0]) >= 24)}
    want = {}
    for i, text in texts.items():
        spans = sorted((m.start(), place, kind, m.end()) for place, (kind, (pattern, fits)) in enumerate(kinds.items())
                       for m in re.finditer(pattern, text or "") if fits(m))
        listed = ",".join(f"{kind}:{start}:{end}" for start, _, kind, end in spans)
        want[i] = (*[sum(s[2] == kind for s in spans) for kind in kinds], hashlib.sha256(listed.encode()).hexdigest())
    got = secret_scan.secrets_job(spark, folder).collect()
    assert {r.doc_id: (r.n_assign, r.n_access, r.n_hex, r.base_sha256) for r in got} == want


def test_resampling(spark, tables):
    folder, texts = tables

    def runs(text):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))
        return len(words), [crc32(run.encode()) % 10_000 for run in [*words, *map(" ".join, zip(words, words[1:]))]]

    found = {i: runs(text) for i, text in texts.items()}
    here = Counter(b for _, own in found.values() for b in own)
    there = Counter(b for text in (prose(7, 200), "stone stone") for b in runs(text)[1])
    total, target = here.total() + 10_000, there.total() + 10_000
    gain = lambda b: math.floor(1000 * math.log((there[b] + 1) * total / ((here[b] + 1) * target)))
    rows = {}
    for i, (_, own) in found.items():
        weight = sum(map(gain, own)) // len(own) if own else 0
        share = (int(hashlib.sha256(f"7:{i}".encode()).hexdigest()[:8], 16) + 0.5) / 2 ** 32
        rows[i] = [i, len(own), weight, weight + math.floor(-1000 * math.log(-math.log(share))), None]
    long_enough = sorted((i for i in texts if found[i][0] >= 20), key=lambda i: (-rows[i][3], i))
    for rank, i in enumerate(long_enough[:len(long_enough) * 25 // 100], 1):
        rows[i][4] = rank
    got = resampling.resampling_job(spark, folder)
    assert {tuple(r) for r in got.collect()} == {tuple(row) for row in rows.values()}


def test_resampled_documents_keep_their_columns(spark):
    rows = [(i, f"{'river stone' if i % 4 else 'quiet letter'} {prose(i, 25)}", i, "x") for i in range(40)]
    rows += [(3, rows[3][1], 3, "x"), (None, prose(1, 30), 1, "y"), (50, None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, weight int, rank string")  # names the operator uses
    target = spark.createDataFrame([("quiet letter",)] * 30, "text string")
    drawn = resampling.resample_documents(docs, target, percent=50)
    assert drawn.columns == docs.columns
    assert {tuple(r) for r in drawn.collect()} <= set(rows)
    ranks = resampling.resampling_ranks(docs, target, percent=50)
    assert sorted(r["rank"] for r in ranks.collect() if r["rank"]) == list(range(1, 22))
    nothing = docs.limit(0)
    assert resampling.resampling_ranks(nothing, target).count() == 0
    assert resampling.resample_documents(docs, target.limit(0)).count() == 10
