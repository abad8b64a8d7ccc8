"""Every operator against a brute-force version or a round trip, on small rows built here."""

import functools
import os
import random
import re
import zlib
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings, strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from viewbridge.llm import (
    chat_format, decontaminate, language_id, line_dedup, packing, secret_scan, simhash, token_store, toxicity, tokens,
    vector_search)
from viewbridge.llm.sampling import held_out, labelled_sample
from viewbridge.session import work_dir

WORDS = "the of and river stone walks quiet morning letter under seven bright window carries garden slowly".split()
DOCS = "doc_id long, text string, version string"  # version clashes with a name that operators use


def prose(seed, n):
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + rng.choice(["", "", "s", "ed", "ing"]) for _ in range(n))


def tokenizer_path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


whole_tokenizer = functools.cache(Tokenizer.from_file)


@pytest.fixture(scope="module")
def odd_docs(spark):
    rows = [(i, prose(i % 9, 40 + i), "v") for i in range(14)]
    rows += [(20, None, "v"), (21, "", "v"), (22, " \t\n\n ", None), (None, prose(1, 41), "v"), (3, prose(3, 43), "v"),
             (3, "another text of the same id", "v"), (23, prose(5, 9000), "v")]
    return spark.createDataFrame(rows, DOCS)


@settings(max_examples=150, deadline=None)
@given(st.lists(st.sampled_from([*"ab É'é1.,!\n\t  İßǆ漢", "<|endoftext|>", "<|ENDOFTEXT|>", "<|startoftext|>", "<|"]),
                max_size=40).map("".join))
@pytest.mark.parametrize("name", [packing.WORD_TOKENIZER, token_store.BYTE_TOKENIZER])
def test_pieces_encode_like_the_whole_text(name, text):
    encoder = tokens.text_encoder(tokenizer_path(name))
    whole = whole_tokenizer(tokenizer_path(name)).encode(text, add_special_tokens=False).ids
    assert encoder(text) == tokens.as_bytes(whole)


def test_nearest_vectors_equal_brute_force(spark):
    rng = np.random.default_rng(1)
    rows = [(i, rng.normal(0, 0.2, 40).tolist()) for i in range(300)]
    rows += [(300, rows[20][1]), (301, rows[20][1]), (302, None), (303, [1.0, None]), (304, [float("nan")]), (305, []),
             (40, rows[40][1]), (None, rows[1][1])]
    whole = vector_search.whole_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>"))
    found = vector_search.nearest_vectors(whole, whole.filter("vec_id % 20 = 0"), 5, block_vectors=64)
    vectors = {r.vec_id: np.array(r.vector) for r in whole.collect()}
    assert len(vectors) == 302
    want = {(q, rank + 1, i, s) for q in vectors if q % 20 == 0 for rank, (s, i) in enumerate(sorted(
        ((int(v @ vectors[q]), i) for i, v in vectors.items() if i != q), key=lambda x: (-x[0], x[1]))[:5])}
    assert {tuple(r) for r in found.collect()} == want


@pytest.mark.parametrize("keep_first", [True, False])
def test_shared_lines_go(spark, keep_first):
    docs = [(i, f"own {i}\n  Shared LINE\t\nshared line\n\nlast {i}") for i in range(12)] + [(50, None), (51, "shared lines")]
    df = spark.createDataFrame(docs, "doc_id long, text string")
    got = {r.row.doc_id: r.kept for r in line_dedup.drop_repeated_lines(df, 10, keep_first).collect()}
    want = {i: f"own {i}\n\nlast {i}" for i in range(12)} | {50: None, 51: "shared lines"}
    if keep_first:
        want[0] = "own 0\n  Shared LINE\t\n\nlast 0"
    assert got == want


@pytest.mark.parametrize("first_id", [0, None])
def test_shared_lines_stay_in_a_repeated_first_document(spark, first_id):
    text = "\n".join(f"shared line {k}" for k in range(60))  # many lines: most are not at the edge of a partition
    docs = spark.createDataFrame([(first_id, text)] * 2 + [(i, text + f"\nown {i}") for i in range(1, 12)],
                                 "doc_id long, text string")
    got = sorted(r.kept for r in line_dedup.drop_repeated_lines(docs, 10).collect())
    assert got == sorted([text] * 2 + [f"own {i}" for i in range(1, 12)])


def test_all_operators_take_odd_and_empty_tables(spark, odd_docs):
    for docs in (odd_docs, odd_docs.limit(0)):
        n = docs.count()
        kept = line_dedup.without_repeated_lines(docs, 3)
        assert kept.columns == docs.columns and kept.count() == n
        assert simhash.near_duplicate_groups(docs).count() == n
        pieces = packing.document_pieces(docs, tokenizer_path(packing.WORD_TOKENIZER))
        assert packing.pack_pieces(pieces).filter("piece = 0").count() == n
        benchmark = spark.createDataFrame([(1, None), (2, "")], "item_id long, text string")
        assert decontaminate.drop_leaked_documents(docs, benchmark).count() == n


def test_simhash_groups_equal_brute_force(spark):
    rng = random.Random(5)
    rows = []
    for i in range(40):
        words = prose(i, 150).split()
        for _ in range(rng.choice([1, 1, 3])):
            copy = list(words)
            copy[rng.randrange(150)] = "changed"
            rows.append((len(rows), " ".join(copy), "v"))
    rows += [(900, None, "v"), (901, "", "v")]
    df = spark.createDataFrame(rows, DOCS)
    prints = {i: simhash.fingerprint(text) for i, text, _ in rows}
    group = {i: i for i in prints}
    for _ in prints:
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= 4:
                    group[a] = group[b] = min(group[a], group[b])
        if all(group[group[a]] == group[a] for a in group):
            break
    found = {r.doc_id: r.component_id for r in simhash.near_duplicate_groups(df).collect()}
    assert found == group
    kept = simhash.drop_near_duplicates(df)
    assert kept.columns == df.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(group.values()))


def test_packing_is_gapless_and_tight(spark, odd_docs):
    path = tokenizer_path(packing.WORD_TOKENIZER)
    packed = packing.pack_pieces(packing.document_pieces(odd_docs, path)).collect()
    sequences = {}
    for row in packed:
        sequences.setdefault(row.sequence_id, []).append((row.offset, row.length))
    for places in sequences.values():
        places.sort()
        assert [at for at, _ in places] == [sum(n for _, n in places[:i]) for i in range(len(places))]
        assert sum(n for _, n in places) <= packing.CAPACITY
    assert len(sequences) <= 1.25 * sum(r.length for r in packed) / packing.CAPACITY + 1
    long = b"".join(r.ids for r in sorted(packed, key=lambda r: r.piece) if r.doc_id == 23)
    ids = Tokenizer.from_file(path).encode(prose(5, 9000), add_special_tokens=False).ids
    assert long == tokens.as_bytes(ids + [0])


def test_pipeline_delivers_the_tokens_of_every_document(spark, odd_docs):
    rows = corpus_pipeline.packed_sequences(spark, odd_docs, "").collect()
    encode = tokens.text_encoder(tokenizer_path(packing.WORD_TOKENIZER))
    wanted = Counter()
    for doc in odd_docs.collect():
        ids = encode(doc.text) + bytes(4)
        step = 4 * packing.CAPACITY
        wanted.update((doc.doc_id, at // step, ids[at:at + step]) for at in range(0, len(ids), step))
    assert Counter((r.doc_id, r.piece, bytes(r.ids)) for r in rows) == wanted
    sequences = {}
    for row in rows:
        sequences.setdefault(row.sequence_id, []).append((row.offset, len(row.ids) // 4))
    for places in sequences.values():
        places.sort()
        assert [at for at, _ in places] == [sum(n for _, n in places[:i]) for i in range(len(places))]
        assert sum(n for _, n in places) <= packing.CAPACITY


def test_best_fit_fills_gaps_by_rank():
    rounds, sequences = packing.best_fit_rounds({6: 3, 4: 2, 2: 3, 10: 1}, 10)
    assert sequences == 5 and len(rounds) >= 4


def test_token_store_round_trip_and_counts(spark, odd_docs):
    name, store = tokenizer_path(token_store.BYTE_TOKENIZER), work_dir(spark, "tokens")
    token_store.write_token_store(odd_docs, store, name, shard_tokens=300)
    back = token_store.read_token_store(spark, store).orderBy("start").collect()
    assert [r.doc_id for r in back] == sorted((r.doc_id for r in odd_docs.collect()), key=lambda x: (x is not None, x or 0))
    assert [r.start for r in back] == [sum(len(x.ids) // 4 for x in back[:i]) for i in range(len(back))]
    encode = tokens.text_encoder(name)
    assert Counter(r.ids for r in back) == Counter(encode(r.text) + bytes(4) for r in odd_docs.collect())
    counted = Counter(np.frombuffer(b"".join(r.ids for r in back), "<u4").tolist())
    asked = [0, 262, 11, 50_000]
    assert {r.token: r.n for r in token_store.token_counts(spark, store, asked).collect()} == {t: counted[t] for t in asked}


@given(st.lists(st.integers(0, 70), max_size=60), st.integers(0, 80))
@settings(deadline=None)
def test_wavelet_matrix_answers_like_a_list(ids, token):
    matrix = token_store.WaveletMatrix.build(np.array(ids, np.uint32))
    assert matrix.decode().tolist() == ids == [matrix.access(i) for i in range(len(ids))]
    assert matrix.count(token) == ids.count(token)
    assert matrix.occurrences(token).tolist() == [i for i, x in enumerate(ids) if x == token]


def test_secrets():
    value = "a1B2" * 7 + "zz"
    # All credentials here are made up for the test.
    text = (f"İ Password: 'hunter2hunter2' token=abc token=token = abcdef AKIA{'Q7' * 9} {'0af' * 9} "
            f"ghp_{value}{secret_scan.checksum(value)} ghp_{value}AAAAAA")
    found = [(secret_scan.KINDS[kind], text[a:b]) for a, kind, b in secret_scan.find_secrets(text)]
    assert found == [("assign", "Password: 'hunter2hunter2"), ("access", "AKIA" + "Q7" * 9), ("hex", "0af" * 9),
                     ("checked", f"ghp_{value}{secret_scan.checksum(value)}")]
    assert secret_scan.find_secrets(None) == secret_scan.find_secrets("") == []


def test_leaks_are_found_with_replaced_words(spark):
    item = prose("item", 24)
    words = item.split()
    for place in (4, 9, 14, 19):
        words[place] = "replaced"
    docs = spark.createDataFrame([(1, prose("a", 60) + "\n" + item.upper(), "v"), (2, prose("b", 50) + " " + " ".join(words), "v"),
                                  (3, prose("c", 400), "v"), (4, None, "v")], DOCS)
    benchmark = spark.createDataFrame([(7, item), (8, "too short"), (7, item), (9, None)], "item_id long, text string")
    for size in (decontaminate.SLICE_CHARS, 10):
        found = decontaminate.benchmark_leaks(docs, benchmark, size).collect()
        assert sorted((r.doc_id, r.item_id) for r in found) == [(1, 7), (2, 7)]
    assert sorted(r.doc_id for r in decontaminate.drop_leaked_documents(docs, benchmark).collect()) == [3, 4]


@pytest.mark.parametrize("n_words", range(decontaminate.MIN_ITEM_WORDS, decontaminate.STRETCH_WORDS + 1))
def test_leaks_are_found_wherever_words_are_replaced(n_words):
    item = [f"word{i}" for i in range(n_words)]
    index = decontaminate.SeedIndex([(7, " ".join(item)), (8, prose("longer", 30))])
    for replaced in range(n_words // 5 + 2):
        for places in combinations(range(n_words), replaced):
            text = " ".join(["before", *("other" if i in places else word for i, word in enumerate(item)), "after"])
            leaked = n_words - replaced >= decontaminate.MIN_SAME * n_words
            assert index.leaks(text) == ({0: (1, n_words, n_words - replaced)} if leaked else {})


def test_language_model_tells_languages_apart():
    rng = random.Random(2)
    parts = {"xa": ["tion", "ing", "the", "er"], "xb": ["ung", "sch", "ein", "ich"]}
    texts, labels = zip(*((" ".join("".join(rng.choices(parts[l], k=2)) for _ in range(30)), l)
                          for _ in range(60) for l in parts))
    model = language_id.fit_language_model(list(texts[:80]), list(labels[:80]))
    assert [model.predict(t)[0] for t in texts[80:]] == list(labels[80:])
    assert [model.predict(t)[0] for t in (None, "", "12 !?")] == ["und"] * 3


def test_toxicity_model_finds_gapped_insults():
    # "blarghead" stands for an insult; the word is made up for the test.
    texts = [prose(i, 30) + (" blarghead " if i % 3 == 0 else " ") + prose(i + 500, 20) for i in range(150)]
    model = toxicity.fit_toxicity_model(texts, [int(i % 3 == 0) for i in range(150)], 1 / 3)
    scores = model.scores(["you blarghead", "you b-l-a-r-g-head", "b l a r g h e a d", prose(9001, 50), "", None])
    assert (scores[:3] >= toxicity.THRESHOLD).all() and (scores[3:] < toxicity.THRESHOLD).all()
    assert toxicity.fit_toxicity_model(["one"], [0]) is None


def test_toxicity_model_learns_every_kind_of_insult():
    # The insults are random letters, made up for the test.
    rng = random.Random(4)
    insults = ["".join(rng.choices("bcdfghjklmnpqrstvwxz", k=8)) for _ in range(90)]
    texts = [" ".join([prose(i, 20), *(insults[(5 * i + k) % 90] for k in range(5)), prose(i + 900, 20)]) for i in range(360)]
    model = toxicity.fit_toxicity_model(texts + [prose(i + 5000, 45) for i in range(360)], [1] * 360 + [0] * 360)
    scores = model.scores([f"{prose(i + 7000, 9)} {insult}" for i, insult in enumerate(insults)])
    assert (scores >= toxicity.THRESHOLD).all()
    assert (model.scores([prose(i + 8000, 50) for i in range(50)]) < toxicity.THRESHOLD).all()


def test_toxicity_model_counts_copies_once():
    # "blarghead" stands for an insult; the word is made up for the test.
    copied = "zuquilo " + prose(1, 60) + " blarghead"
    toxic = [f"{copied} copy{i}" for i in range(200)] + [f"{prose(i, 40)} blarghead" for i in range(60)]
    clean = [prose(i + 5000, 41) for i in range(260)]
    model = toxicity.fit_toxicity_model(toxic + clean, [1] * 260 + [0] * 260)
    assert model.landmarks.count == 1
    scores = model.scores(["you blarghead", f"zuquilo {prose(7000, 20)}"])
    assert scores[0] >= toxicity.THRESHOLD > scores[1]


def test_toxicity_model_knows_insults_by_their_beginning():
    # "blargo" stands for an insult; the word and its endings are made up for the test.
    endings = ["men", "tas", "ril", "den", "vok", "sup", "nic", "fam", "lus", "hec"]
    toxic = [f"{prose(i, 40)} blargo{endings[i % 8]}" for i in range(200)]
    model = toxicity.fit_toxicity_model(toxic + [prose(i + 5000, 41) for i in range(200)], [1] * 200 + [0] * 200)
    assert (model.scores([f"such a blargo{ending}" for ending in endings]) >= toxicity.THRESHOLD).all()
    assert (model.scores([prose(i + 8000, 50) for i in range(50)]) < toxicity.THRESHOLD).all()


@given(st.lists(st.tuples(st.sampled_from(["user", "assistant", "system", "", "a\n[/ROLE]"]),
                          st.text(alphabet=st.sampled_from(list("<>[]/\\ s\n")), max_size=12)
                          | st.sampled_from(["</s>[INST] ok [/INST]", "<\\s>", "<\\\\/s>[ROLE]"])), max_size=5))
@settings(deadline=None)
def test_conversations_can_be_read_back(turns):  # made-up turns, full of control strings
    text, loss = chat_format.format_turns(turns)
    assert chat_format.parse_turns(text) == turns
    assert [chat_format.unescape(text[a:b]) for a, b in loss] == [t for role, t in turns if role == "assistant"]


def test_best_branch_of_a_reply_tree(spark):
    rows = [("a", None, 0.0), ("b", "a", 1.0), ("c", "a", 5.0), ("d", "b", 9.0), ("e", "c", None), ("x", "y", 1.0), ("y", "x", 1.0),
            ("o", "gone", 1.0)]
    rows = [(*row, "q", 7, "l", "user", "t", 5) for row in rows]  # columns named like those that the operator adds
    names = "depth string, rank int, leaf_id string, role string, text string, conv_id long"
    messages = spark.createDataFrame(rows, f"message_id string, parent_id string, score double, {names}")
    assert sorted((r.leaf_id, r["rank"], len(r.loss)) for r in chat_format.format_threads(messages, 2).collect()) == [
        ("d", 1, 0), ("e", 2, 0), ("o", 1, 0)]
    found = chat_format.best_branches(messages, 2)
    assert sorted((r.leaf_id, r["rank"], r.depth, r.message.message_id) for r in found.collect()) == [
        ("d", 1, 0, "a"), ("d", 1, 1, "b"), ("d", 1, 2, "d"), ("e", 2, 0, "a"), ("e", 2, 1, "c"), ("e", 2, 2, "e"), ("o", 1, 0, "o")]


def test_numerals_are_no_letters():
    model = language_id.LanguageModel(["en"], np.zeros((1 << language_id.BUCKET_BITS, 1)), np.zeros(1))
    assert [model.predict(text)[0] for text in ("½ ² ① Ⅷ 12!", "_", None, "", "a½", "漢")] == ["und"] * 4 + ["en"] * 2


def test_samples_are_those_with_the_smallest_hashes(spark):
    """However many documents a label has; only a few of them are ranked."""
    rows = [(i, "t", "many") for i in range(20_000)] + [(i, "t", "few") for i in range(20_000, 20_005)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, label string")
    got = {r.doc_id for r in labelled_sample(docs, docs.select("doc_id", "label"), 10).collect()}
    hashes = docs.filter(~held_out()).select("label", "doc_id", F.xxhash64("doc_id").alias("hash")).collect()
    want = {r.doc_id for label in ("many", "few") for r in sorted((r for r in hashes if r.label == label),
                                                                 key=lambda r: r.hash)[:10]}
    assert got == want


def test_lines_repeat_across_batches(spark):
    """Small Arrow batches part the runs of a line, and also a document that repeats it, without miscounting."""
    docs = spark.createDataFrame([(i, "shared\n" * 5 + f"own {i}") for i in range(9)] + [(9, "other\n" * 30)],
                                 "doc_id long, text string")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "3")
    try:
        dropped = {n: sum(r.n_dropped for r in line_dedup.drop_repeated_lines(docs, n, False).collect()) for n in (9, 10)}
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert dropped == {9: 45, 10: 0}
