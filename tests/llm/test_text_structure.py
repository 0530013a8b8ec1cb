"""Merkle manifest, periodic runs and SimHash components against brute force.

All rows are made up for these tests.
"""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from horizoncast.llm import merkle_manifest, periodic_runs, simhash_join

WORDS = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, digest int, size int, tree string, key string"
ODD = [None, "", " \n\t ", "word", "Zwei Wörter", "Zwei Wörter", "a  b\n   c ", "x\x1cy\x85z u v"]


def frame(spark, rows):
    """(doc_id, source, text) rows with extra columns whose names operators use themselves."""
    return spark.createDataFrame([(i, s, None if i == 3 else "de", 7, t, 1, 2, "t", "k") for i, s, t in rows], SCHEMA)


# ------------------------------------------------------------------ manifest

def sha(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(*fields) -> str:
    return sha(*["-" if f is None else f"{len(str(f).encode())}:{f}" for f in fields])


def climb(nodes: list[str]) -> tuple[str, list[list[str]]]:
    """Top of a tree of threes, and each leaf's siblings up to it."""
    paths, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for leaf_no, place in enumerate(at):
            run = place // 3 * 3
            paths[leaf_no] += [(nodes[run:place], nodes[place + 1 : run + 3])]
            at[leaf_no] = place // 3
        nodes = [sha(*nodes[i : i + 3]) for i in range(0, len(nodes), 3)]
    return nodes[0], paths


@pytest.mark.parametrize("levels", [1, 2, 8])
def test_manifest_equals_whole_trees(spark, levels):
    sizes = {None: 1, "": 2, "a": 31, "b": 9, "ä": 4, "z": 3, "Z": 1}
    rows = [(100 * k + i * 7 % 97, s, f"text\n{i}" if i % 5 else None) for k, (s, n) in enumerate(sizes.items()) for i in range(n)]
    found = F.when(F.col("doc_id") % 2 == 0, F.replace("text", F.lit("\n"), F.lit(""))).otherwise(F.col("text"))
    got = {r.doc_id: r for r in merkle_manifest.leaf_versions(spark, frame(spark, rows), {"text": found}, levels).collect()}
    assert len(got) == len(rows)
    trees = {}
    for i, s, t in sorted(rows):
        trees.setdefault(s, []).append((i, leaf(i, s, None if i == 3 else "de", 7, t), t))
    names = sorted(trees, key=lambda s: (s is not None, (s or "").encode()))
    tops = {s: climb([d for _, d, _ in trees[s]]) for s in names}
    root, upper = climb([tops[s][0] for s in names])
    for s, above in zip(names, upper):
        for (i, digest, text), path in zip(trees[s], tops[s][1]):
            r = got[i]
            steps = path + above
            assert (r.leaf, r.subroot, r.root) == (digest, tops[s][0], root)
            assert r.proof == "".join("".join(a + b) for a, b in steps)
            now = text.replace("\n", "") if text and i % 2 == 0 else text
            copied = [leaf(i, s, None if i == 3 else "de", 7, now)]
            for a, b in steps:
                copied.append(sha(*a, copied[-1], *b))
            assert r.version == copied
            assert (r.version[-1] == root) == (now == text)


def test_manifest_of_odd_rows(spark):
    docs = frame(spark, [(5, "s", "same"), (5, "s", "same"), (None, "s", "no id"), (5, "s", "other"), (3, None, None)])
    got = merkle_manifest.leaf_versions(spark, docs, {}).collect()
    assert len(got) == 5 and len({r.root for r in got}) == 1
    assert all(r.version[-1] == r.root for r in got)
    assert merkle_manifest.leaf_versions(spark, docs.limit(0), {}).collect() == []


# ------------------------------------------------------------------ runs

def plain_runs(words: list[str]) -> list[tuple[int, int, int]]:
    n, found = len(words), {}
    for q in range(1, n // 3 + 1):
        i = 0
        while i + q < n:
            j = i
            while j + q < n and words[j] == words[j + q]:
                j += 1
            if j - i + q >= max(24, 3 * q):
                found.setdefault((i, j - i + q), q)
            i = max(j, i) + 1
    return sorted(((s, m, q) for (s, m), q in found.items()), key=lambda r: (r[0], r[2]))


def periodic_text(r: random.Random) -> str:
    out = []
    for _ in range(r.randint(1, 6)):
        unit = r.choices("ab" if r.random() < 0.5 else "abcdefgh", k=r.randint(1, 12))
        out += r.choices("abcxyz", k=r.randint(0, 9)) + (unit * 40)[: r.randint(1, 90)]
        if r.random() < 0.3:
            out += out[-r.randint(1, len(out)) :]
    return " ".join(out)


def test_runs_equal_plain_search(spark):
    r = random.Random(5)
    texts = ODD + [periodic_text(r) for _ in range(400)] + ["a " * 3000, "Line of text " * 30, "x\ny " * 11 + "x y", "x y " * 12]
    got = periodic_runs.periodic_runs(spark, frame(spark, [(i, "s", t) for i, t in enumerate(texts)])).collect()
    assert len(got) == len(texts)
    several = 0
    for row in got:
        words = WORDS.findall(texts[row.doc_id] or "")
        want = plain_runs(words)
        several += len(want) > 1
        assert [tuple(x) for x in row.runs] == want
        dropped = {i for s, m, q in want for i in range(s + q, s + m)}
        assert row.collapsed == " ".join(w for i, w in enumerate(words) if i not in dropped)
    assert several > 50


def test_run_report_picks_the_most_repeated(spark):
    text = "a b " * 15 + "c " + "d " * 24 + "e " + "f " * 24
    docs = frame(spark, [(1, "s", text), (2, "s", None), (2, "s", None)])
    rows = sorted(periodic_runs.run_report(spark, docs).collect())
    assert rows[0][:6] == (1, 3, 31, 24, 1, 24000)
    assert rows[0].runs_sha256 == hashlib.sha256(b"0,30,2\n31,24,1\n56,24,1\n").hexdigest()
    assert rows[0].collapsed_sha256 == hashlib.sha256(b"a b c d e f").hexdigest()
    assert rows[1] == rows[2] and rows[1][:6] == (2, 0, None, None, None, None)
    assert rows[1].runs_sha256 == rows[1].collapsed_sha256 == hashlib.sha256(b"").hexdigest()
    assert periodic_runs.run_report(spark, docs.limit(0)).collect() == []


# ------------------------------------------------------------------ SimHash

def plain_fingerprint(text: str | None) -> int:
    words = WORDS.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(codes: list[int]) -> list[int]:
    """Smallest position that links of at most three bits reach."""
    values = np.array(codes, np.uint64)
    labels = list(range(len(codes)))
    for start in range(len(codes)):
        if labels[start] != start:
            continue
        todo = [start]
        while todo:
            for i in np.flatnonzero(np.bitwise_count(values ^ values[todo.pop()]) <= 3).tolist():
                if labels[i] > start:
                    labels[i] = start
                    todo.append(i)
    return labels


def test_simhash_components_of_texts(spark):
    r = random.Random(3)
    texts = list(ODD)
    for _ in range(40):
        words = r.choices([f"{c}Wort{i}" for c in "aé" for i in range(300)], k=r.randint(1, 300))
        for _ in range(r.randint(1, 5)):
            texts.append(" ".join(words))
            words[r.randrange(len(words))] = "Changed"
    got = sorted(simhash_join.near_duplicates(spark, frame(spark, [(i, "s", t) for i, t in enumerate(texts)])).collect())
    codes = [plain_fingerprint(t) for t in texts]
    assert [r.fingerprint % (1 << 64) for r in got] == codes
    assert [r.component_id for r in got] == plain_components(codes)
    assert len(set(plain_components(codes))) < len(set(codes))


@pytest.mark.parametrize("cell_rows", [3, 40, simhash_join.CELL_ROWS])
def test_trie_join_finds_every_link(spark, tmp_path, cell_rows):
    """Chains of codes one to four bits apart, in cells that need splitting and in cells that do not."""
    from horizoncast.session import Workspace

    r = random.Random(cell_rows)
    codes = {0, (1 << 64) - 1}
    for _ in range(60):
        code = r.choice([r.getrandbits(64), 0xFFFF << 32, 0x1234 << 48])
        for _ in range(r.randint(1, 20)):
            codes.add(code)
            for bit in r.sample(range(64), r.choice([1, 2, 3, 3, 4, 4])):
                code ^= 1 << bit
    codes = sorted(codes)
    signed = np.array(codes, np.uint64).view(np.int64).tolist()
    links = simhash_join.linked_fingerprints(Workspace(spark, "test"), spark.createDataFrame([(c,) for c in signed], "fingerprint long"), cell_rows).collect()
    place = {c: i for i, c in enumerate(signed)}
    assert len(links) < 5 * 9 * len(codes)
    parent = list(range(len(codes)))

    def top(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for a, b in links:
        x, y = sorted((top(place[a]), top(place[b])))
        parent[y] = x
    assert [top(i) for i in range(len(codes))] == plain_components(codes)


def test_simhash_of_odd_tables(spark):
    docs = frame(spark, [(None, "s", None), (4, "s", ""), (None, "s", "alone in its group")])
    got = {(r.doc_id, r.component_id) for r in simhash_join.near_duplicates(spark, docs).collect()}
    assert got == {(None, 4), (4, 4), (None, None)}
    assert simhash_join.near_duplicates(spark, docs.limit(0)).collect() == []
