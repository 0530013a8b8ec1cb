"""Each operator against brute force, an exact round trip or a stated property.

All rows are made up for these tests, words and secrets included.
"""

from __future__ import annotations

import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from horizoncast.llm import (
    attribution, encoding, hamming_search, language_model, mixing, near_duplicates, order_minhash, packing, secrets, token_files,
    toxicity,
)
from horizoncast.llm.encoding import id_encoder, read_tokenizer, tokenizer_path
from horizoncast.session import Workspace, run_dir
from pyspark.sql import functions as F

ODD = [(1, None), (2, ""), (3, " \n\t "), (4, "word"), (5, "Zwei Wörter"), (5, "Zwei Wörter"), (None, "no id"), (7, "a  b\n   c ")]
SCHEMA = "doc_id long, text string, source string, ids string, row int, label int"
WORDS = re.compile(r"[^\x20\x09-\x0D]+")


def prose(seed: int, n: int) -> str:
    r = random.Random(seed)
    return " ".join("".join(r.choices("aeinorst", k=r.randint(2, 7))) for _ in range(n))


def frame(spark, rows):
    """Rows with extra columns whose names operators use themselves."""
    return spark.createDataFrame([(i, t, f"s{(i or 0) % 3}" if i != 4 else None, "x", 1, 2) for i, t in rows], SCHEMA)


@pytest.fixture(scope="module")
def rows():
    return ODD + [(i, prose(i, 5 + 37 * (i % 9))) for i in range(10, 60)] + [(90, prose(90, 9000))]


def test_packing_round_trip(spark, rows):
    got = packing.pack_documents(spark, frame(spark, rows), tokenizer_path("byte_bpe_50k.json"), capacity=256).collect()
    tokenizer = Tokenizer.from_file(tokenizer_path("byte_bpe_50k.json"))
    want = Counter((i, *tokenizer.encode(t or "", add_special_tokens=False).ids, 0) for i, t in rows)
    joined: dict = {}
    for r in sorted(got, key=lambda r: r.start):
        joined.setdefault(r.doc_id, []).extend(np.frombuffer(r.ids, "<u4").tolist())
    repeated = joined.pop(5)
    assert {(i, *ids) for i, ids in joined.items()} == {x for x in want if x[0] != 5}
    assert repeated[: len(repeated) // 2] == repeated[len(repeated) // 2 :]
    by_sequence: dict = {}
    for r in got:
        by_sequence.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for parts in by_sequence.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 256
    bound = packing.lower_bound(np.bincount([r.length for r in got], minlength=257))
    assert bound <= len(by_sequence) <= bound + 1


def test_bound_knows_that_large_pieces_cannot_share():
    assert packing.lower_bound(np.bincount([6] * 4, minlength=11)) == 4
    assert packing.piece_bounds(5, 2) == [(0, 1), (1, 2), (3, 2)]


def test_token_files_round_trip(spark, rows):
    path = run_dir(spark, "test-token-files")
    token_files.write_token_files(spark, frame(spark, rows), tokenizer_path("word_bpe_49k.json"), path, end_id=2)
    got = token_files.read_token_files(spark, path).orderBy("start").collect()
    tokenizer = Tokenizer.from_file(tokenizer_path("word_bpe_49k.json"))
    want = Counter((i, *tokenizer.encode(t or "", add_special_tokens=False).ids, 2) for i, t in rows)
    assert Counter((r.doc_id, *np.frombuffer(r.ids, "<u4").tolist()) for r in got) == want
    assert [r.start for r in got] == np.cumsum([0, *[r.n_tokens for r in got]])[:-1].tolist()
    assert [r.doc_id or 0 for r in got] == sorted(r.doc_id or 0 for r in got)
    one = token_files.read_token_files(spark, path, [12]).collect()
    assert [(r.doc_id, r.start, r.ids) for r in one] == [(r.doc_id, r.start, r.ids) for r in got if r.doc_id == 12]


def test_section_counts_add_up(spark, rows):
    docs = frame(spark, rows).withColumn("lengths", attribution.line_lengths(F.col("text")))
    got = attribution.attribute_tokens(spark, docs, tokenizer_path("byte_bpe_50k.json")).groupBy("doc_id").agg(F.sum("n_tokens")).collect()
    tokenizer, want = Tokenizer.from_file(tokenizer_path("byte_bpe_50k.json")), Counter()
    for i, t in rows:
        want[i] += len(tokenizer.encode(t or "", add_special_tokens=False).ids)
    assert dict(got) == dict(want)


def test_boundary_rules():
    spans, lengths = np.array([[0, 2], [2, 7], [7, 9]]), np.array([3, 6])
    assert attribution.count_by_section(spans, lengths, "first").tolist() == [2, 1]
    assert attribution.count_by_section(spans, lengths, "last").tolist() == [1, 2]
    assert attribution.count_by_section(spans, lengths, "most").tolist() == [1, 2]


def test_mix_reaches_targets(spark):
    docs = [(i, "w " * (1 + i % 7), f"s{i % 4 if i % 40 else 9}") for i in range(4000)] + [(5000, None, None)]
    docs = spark.createDataFrame(docs, "doc_id long, text string, source string")
    got = mixing.mix_sources(spark, docs).collect()
    taken, target, size = Counter(), {}, {}
    for r in got:
        assert r.taken in [n * r.size for n in range(4)]
        taken[r.source] += r.taken
        target[r.source], size[r.source] = r.target, r.source_size
    assert math.isclose(sum(target.values()), sum(size.values()))
    assert all(abs(taken[s] - target[s]) <= 7 for s in target)
    assert all(target[s] <= 3 * size[s] + 1e-6 for s in target)
    assert mixing.take_mix(spark, docs).select(F.sum(mixing.count_words(F.col("text")))).first()[0] == sum(taken.values())


def test_near_duplicates_equal_brute_force(spark, rows):
    r = random.Random(1)
    copies = []
    for i in range(100, 160):
        words = prose(10 + i % 3, 120).split()
        for _ in range(i % 9):
            words[r.randrange(len(words))] = "changed"
        copies.append((i, " ".join(words)))
    rows = [row for row in rows if row[0] is not None and row[0] != 90] + copies
    sets = []
    for _, text in rows:
        words = WORDS.findall((text or "").lower())
        sets.append({tuple(words[i : i + 4]) for i in range(max(1, len(words) - 3))} if words else set())
    label = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 80 * len(a | b) and label[i] != label[j]:
                old, new = max(label[i], label[j]), min(label[i], label[j])
                label = [new if x == old else x for x in label]
    smallest = {x: min(rows[i][0] for i, y in enumerate(label) if y == x) for x in label}
    want = sorted((rows[i][0], len(sets[i]), smallest[label[i]]) for i in range(len(rows)))
    found = near_duplicates.near_duplicates(spark, frame(spark, rows), width=4)
    assert sorted(tuple(x) for x in found.select("doc_id", "n_shingles", "component_id").collect()) == want
    assert found.filter("first").count() == len(set(label))


def test_pair_at_the_threshold_with_unlike_registers_is_linked(spark):
    # 889 of 1,111 shingles are common (0.8002), but 77 of the 512 register bits differ where 51 are expected.
    words = [f"a1256x{i}" for i in range(1003)]
    changed = words[:892] + [f"b1256x{i}" for i in range(111)]
    found = near_duplicates.near_duplicates(spark, frame(spark, [(1, " ".join(words)), (2, " ".join(changed))]), width=4)
    assert [r.component_id for r in found.collect()] == [1, 1]


def test_search_equals_brute_force(spark):
    r = np.random.default_rng(3)
    codes = [(i, int(c)) for i, c in enumerate(r.integers(-(1 << 63), (1 << 63) - 1, 300))] + [(i, 77) for i in range(300, 400)] + [(400, None)]
    rows = spark.createDataFrame(codes, "id long, code long")
    got = {}
    for x in hamming_search.nearest_codes(spark, rows, rows.filter("id % 50 = 0"), k=3).orderBy("rank").collect():
        got.setdefault(x.query_id, []).append((x.distance, x.neighbour_id))
    known = dict(codes[:-1])
    want = {q: sorted((bin((known[q] ^ c) & ((1 << 64) - 1)).count("1"), i) for i, c in known.items() if i != q)[:3] for q in range(0, 400, 50)}
    assert got == want


def test_language_model_baseline_and_filter(spark, rows):
    got = language_model.score_texts(spark, frame(spark, rows), F.coalesce(F.col("doc_id") % 5 != 0, F.lit(True))).collect()
    tokens = [([*WORDS.findall((t or "").lower()), None], i is None or i % 5 != 0) for i, t in rows]
    counts = Counter(w for words, trains in tokens if trains for w in words)
    n, v = sum(counts.values()), len(counts)
    want = sorted((len(w), sum(counts[x] > 0 for x in w), round(sum(math.log10((counts[x] + 1) / (n + v + 1)) for x in w), 6)) for w, _ in tokens)
    assert sorted((r.n_tokens, r.n_known, round(r.base_score, 6)) for r in got) == want
    assert all(r.score <= 0 for r in got)
    keys = np.random.default_rng(0).integers(0, 1 << 63, 5000).astype(np.uint64) * np.uint64(2)
    true = np.arange(5000) % 50 + 1
    words = language_model.build_shard(keys, true)
    read = language_model.FrequencyFilter(words, np.array([0, len(words)]))
    assert (read.levels(keys) >= language_model.levels(true)).all() and (read.levels(keys) == language_model.levels(true)).mean() > 0.99
    assert np.mean(read.levels(keys + np.uint64(1)) > 0) < 2 * language_model.false_hits(words) + 0.001 < 0.002


@pytest.mark.parametrize("shard_bytes", [8 << 10, 8 << 20])
def test_language_model_scores_equal_plain_counts(spark, rows, monkeypatch, shard_bytes):
    """The same smoothing over exact counts, with their levels worked out one by one."""
    monkeypatch.setattr(language_model, "SHARD_TEXT_BYTES", shard_bytes)
    bounds, level = {}, 0
    while len(bounds) < 20_000:
        level += 1
        alike = range(math.ceil(1.5 ** (level - 1)), math.ceil(1.5**level))
        bounds |= {n: (alike[0], alike[-1]) for n in alike}
    texts = [[*WORDS.findall((t or "").lower()), None] for _, t in rows]
    words, pairs = Counter(w for t in texts for w in t), Counter(p for t in texts for p in zip([None, *t], t))
    model, _ = language_model.train_language_model(spark, frame(spark, rows).select("text"), Workspace(spark, "test-language-model"))
    room = 100 + model.mistaken

    def chance(before, word):
        low = min(bounds[pairs[before, word]][0] if pairs[before, word] else 0, bounds[words[before]][1])
        return (low + 100 * (bounds[words[word]][0] + 1) / (words.total() + len(words) + 1)) / (bounds[words[before]][1] + room)

    want = sorted((len(t), sum(math.log10(chance(*p)) for p in zip([None, *t], t))) for t in texts)
    got = sorted((r.n_tokens, r.score) for r in language_model.score_texts(spark, frame(spark, rows), F.lit(True)).collect())
    # A pair found by mistake may raise a score a little.
    assert [n for n, _ in got] == [n for n, _ in want]
    assert np.allclose([s for _, s in got], [s for _, s in want], rtol=2e-3)


def test_next_word_probabilities_add_up_to_at_most_one(spark):
    r = random.Random(5)
    vocabulary = [prose(i, 1) + str(i) for i in range(30_000)]
    texts = [" ".join(vocabulary[int(len(vocabulary) * r.random() ** 3)] for _ in range(400)) for _ in range(400)]
    df = spark.createDataFrame([(t,) for t in texts], "text string")
    model, _ = language_model.train_language_model(spark, df, Workspace(spark, "test-language-model"))
    filters = language_model.open_filters(model.file, model.starts)
    counts = Counter(w for t in texts for w in t.split())
    for before in [w for w, _ in counts.most_common()][:: len(counts) // 12]:
        tokens, text = language_model.token_hashes(pa.array([before, *[f"{before} {w}" for w in counts]]))
        logs = language_model.token_logs(model, *filters, tokens, text, *np.unique(tokens, return_inverse=True))
        second = np.searchsorted(text, np.arange(len(counts) + 1)) + 1
        assert 0.1 < (10 ** logs[second]).sum() <= 1


def test_fingerprints_follow_edits(spark):
    texts = [("a", prose(1, 300)), ("b", prose(1, 300)), ("c", prose(1, 300)[:-200] + prose(2, 30)), ("d", prose(3, 300)), ("e", ""), ("f", None)]
    df = order_minhash.with_fingerprint(spark.createDataFrame(texts, "name string, text string"), "text", "print")
    pairs = df.alias("x").join(df.alias("y"), F.col("x.name") <= F.col("y.name"))
    near = {(r[0], r[1]): r[2] for r in pairs.select("x.name", "y.name", order_minhash.likeness(F.col("x.print"), F.col("y.print"))).collect()}
    assert near["a", "b"] == near["e", "f"] == 1.0
    assert 0.4 < near["a", "c"] < 1.0 and near["a", "d"] < 0.1 and near["a", "e"] == 0.0


def test_fingerprints_of_text_without_blanks(spark):
    r = random.Random(8)
    dense, other = ("".join(chr(r.randint(0x4E00, 0x9000)) for _ in range(3000)) for _ in range(2))
    texts = [(dense, "x" + dense), (dense, dense[:1500] + "x" + dense[1500:]), (dense, dense[:-1]), (dense, other)]
    df = spark.createDataFrame(texts, "a string, b string")
    df = order_minhash.with_fingerprint(order_minhash.with_fingerprint(df, "a", "of_a"), "b", "of_b")
    near = [n for n, in df.select(order_minhash.likeness(F.col("of_a"), F.col("of_b"))).collect()]
    assert min(near[:3]) > 0.9 and near[3] < 0.1


def test_ids_of_letters_that_normalise_to_marks():
    text = "GEL\u0130. \u0958, \ufb2a! caf\u00e9. word."
    for name in ("word_bpe_49k.json", "byte_bpe_50k.json"):
        path = tokenizer_path(name)
        ids = Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids
        assert np.frombuffer(id_encoder(read_tokenizer(path)).encode(text), "<u4").tolist() == ids


def test_toxicity_examples_share_one_array():
    """Texts of made-up coordinates, as one task receives them."""
    r = np.random.default_rng(1)
    sets = [np.unique(r.integers(0, 300, 40)).astype("<i4") for _ in range(30)]
    places = sorted(range(30), key=lambda i: (i // 2, sets[i].tobytes()))
    rows = [(i % 2, i // 2, sets[i].tobytes()) for i in places for _ in range(2)]
    batches = [pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows[at : at + 7])], names=["toxic", "place", "features"])
               for at in range(0, 60, 7)]
    got = toxicity.training_examples(batches, 4)
    seen = Counter(np.concatenate(sets).tolist())
    assert [(f.tolist(), toxic) for f, toxic in got] == [([x for x in sets[i].tolist() if seen[x] >= 4], i % 2) for i in places]
    assert len({f.__array_interface__["data"][0] - 4 * sum(len(g) for g, _ in got[:k]) for k, (f, _) in enumerate(got)}) == 1


def test_toxicity_learns_planted_words(spark):
    docs = [(i, prose(i, 60) + (" grobnak zifflor" if i % 4 == 0 else "")) for i in range(1200)]
    df = frame(spark, docs + ODD)
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(1200) if i % 5], "doc_id long, toxic int")
    scored = toxicity.score_toxicity(spark, df, toxicity.fit_toxicity(spark, df, labels))
    assert scored.columns == [*df.columns, "toxicity"] and scored.count() == 1200 + len(ODD)
    held = scored.filter("doc_id >= 10 AND doc_id % 5 = 0").select("doc_id", "toxicity").collect()
    assert np.mean([(r.toxicity >= 0.5) == (r.doc_id % 4 == 0) for r in held]) > 0.97


def test_secrets_are_masked_and_numbers_stay(spark):
    keys = {i: "%032x" % random.Random(i).getrandbits(128) for i in range(200)}
    docs = [(i, f"{prose(i, 20)} token = \"{keys[i]}\" {prose(i + 1, 9)}" if i % 2 else f"{prose(i, 20)} order 4000{i:012d} came") for i in range(200)]
    got = secrets.mask_secrets(spark, frame(spark, docs + ODD))
    texts = [(r.doc_id, r.text) for r in got.collect()]
    assert got.columns == SCHEMA.replace(" long", "").replace(" string", "").replace(" int", "").split(", ")
    assert Counter(texts) == Counter([(i, t.replace(keys[i], secrets.MASK)) for i, t in docs] + ODD)


def test_secrets_without_quotes_and_short_ones_are_masked(spark):
    # All names and values are made up for this test.
    def key(i):
        return "%032x" % random.Random(i).getrandbits(128)

    forms = [("API_KEY=", key, ""), ("api_key: ", key, ""), ("AWS_SECRET_ACCESS_KEY_2=", key, ""), ("password = \"", lambda i: f"hunter{i}x!9", "\""),
             ("DB_PASSWORD=", lambda i: "qz" + "kvxwj"[i % 5] * 3 + "Rtp", "")]
    docs, want = [], []
    for i in range(300):
        start, value, end = forms[i % 5] if i % 2 else ("order ", lambda i: f"4000{i:012d}", " came")
        docs.append((i, f"{prose(i, 20)}\n{start}{value(i)}{end}\n{prose(i + 1, 9)}"))
        want.append((i, docs[-1][1].replace(value(i), secrets.MASK) if i % 2 else docs[-1][1]))
    docs.append((300, "password = input(1) and token = get_token(2)"))
    got = secrets.mask_secrets(spark, frame(spark, docs)).select("doc_id", "text").collect()
    assert sorted(map(tuple, got)) == [*want, docs[-1]]


def test_empty_tables(spark):
    none = frame(spark, ODD).limit(0)
    path = tokenizer_path("byte_bpe_50k.json")
    assert packing.pack_documents(spark, none, path).count() == 0
    assert near_duplicates.near_duplicates(spark, none).count() == 0
    assert mixing.mix_sources(spark, none).count() == 0
    assert secrets.mask_secrets(spark, none).count() == 0
    assert language_model.score_texts(spark, none, F.lit(True)).count() == 0
    assert toxicity.score_toxicity(spark, none, toxicity.fit_toxicity(spark, none, none.select("doc_id", F.col("row").alias("toxic")))).count() == 0
    file = run_dir(spark, "test-empty")
    token_files.write_token_files(spark, none, path, file, end_id=0)
    assert token_files.read_token_files(spark, file).count() == 0
    empty = spark.createDataFrame([], "id long, code long")
    assert hamming_search.nearest_codes(spark, empty, empty).count() == 0


def test_folds_use_the_id_as_text(spark):
    ids = spark.range(50).select("id", toxicity.fold_of(F.col("id"), 5).alias("fold")).collect()
    assert all(r.fold == zlib.crc32(str(r.id).encode()) % 5 for r in ids)


def test_encoders_do_not_fill_their_memory_with_words_met_once(monkeypatch):
    monkeypatch.setattr(encoding, "FIRST_WORDS", 100, raising=False)
    encoder = encoding.IdEncoder(read_tokenizer(tokenizer_path("byte_bpe_50k.json")))
    once = encoder.encode(" ".join(f"w{i}" for i in range(3000)))
    assert len(encoder) < 200
    assert encoder.encode(" ".join(f"w{i}" for i in range(3000))) == once and len(encoder) > 2500
