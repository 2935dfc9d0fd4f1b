"""Near-duplicate operators against brute force, on small made-up rows with odd ones among them."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest
import xxhash

from shoplens.llm import embeddings, frames, lines, passages, simhash
from shoplens.llm.components import component_roots, local_roots


def test_components_of_chains_and_hubs(spark):
    rng = random.Random(1)
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)]
    links += [(rng.randrange(200, 300), rng.randrange(200, 300)) for _ in range(60)] + [(7, 7)]
    found = component_roots(spark.createDataFrame(links, "a bigint, b bigint")).collect()
    ends = np.array(links).T
    root = local_roots(300, *ends)
    assert {(r["node"], r["root"]) for r in found} == {(n, root[n]) for a, b in links if a != b for n in (a, b)}
    assert component_roots(spark.createDataFrame([], "a bigint, b bigint")).count() == 0


@pytest.mark.parametrize("block", [2048, 16])
def test_trie_finds_all_close_fingerprints(spark, monkeypatch, block):
    monkeypatch.setattr(simhash, "BLOCK_PRINTS", block)
    rng = np.random.default_rng(2)
    prints = {0, 2**64 - 1}
    for base in rng.integers(0, 2**63, 60).tolist():
        for _ in range(12):
            prints.add(base ^ sum(1 << b for b in set(rng.integers(0, 64, rng.integers(0, 6)).tolist())))
    values = np.array(sorted(prints), np.uint64)
    left, right = np.nonzero(np.bitwise_count(values[:, None] ^ values[None, :]) <= 3)
    want = local_roots(len(values), left, right)
    signed = values.view(np.int64).tolist()
    frame = spark.createDataFrame([(v,) for v in signed], "fingerprint bigint")
    roots = {r["node"]: r["root"] for r in component_roots(simhash.linked_fingerprints(frame, 3)).collect()}
    groups = {}
    for value, group in zip(signed, want.tolist()):
        groups.setdefault(group, set()).add(roots.get(value, value))
    assert all(len(g) == 1 for g in groups.values())
    assert len(set.union(*groups.values())) == len(groups)


def test_simhash_documents(spark):
    words = [f"word{i}" for i in range(400)]
    rows = [(5, " ".join(words)), (3, "\t".join(words).upper()), (9, " ".join(words[:-1])), (1, None)]
    rows += [(2, "\n"), (7, "two Words"), (None, "lonely"), (7, "two Words")]
    frame = spark.createDataFrame(rows, "doc_id bigint, text string").selectExpr("*", "1 AS fingerprint")
    found = {r["doc_id"]: r for r in simhash.near_duplicates(frame).collect()}
    assert [found[i]["component_id"] for i in (5, 3, 9, 1, 2, 7, None)] == [3, 3, 3, 1, 1, 7, None]
    assert found[1]["fingerprint"] == "0" * 16
    assert found[7]["fingerprint"] == xxhash.xxh64_hexdigest(b"two words", 42)
    assert simhash.near_duplicates(frame.limit(0)).count() == 0


def _edits(a: list[str], b: list[str]) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def _near(a: list[str], b: list[str]) -> bool:
    return min(len(a), len(b)) > 4 and 5 * _edits(a, b) <= max(len(a), len(b))


@pytest.mark.parametrize("seed", [4, 7])
def test_lines_against_comparing_all_pairs(spark, monkeypatch, seed):
    monkeypatch.setattr(lines, "_VERY_LONG_LINE", 1000 if seed == 4 else 5)
    rng = random.Random(seed)
    base = [[rng.choice("abcd") for _ in range(rng.randint(1, 9))] for _ in range(30)]
    rows = []
    for doc in range(70):
        text = []
        for _ in range(rng.randint(0, 6)):
            words = list(rng.choice(base))
            at = rng.randrange(len(words))
            words[at : at + rng.randint(0, 1)] = rng.sample(["a", "b", f"x{rng.randrange(9)}"], rng.randint(0, 1))
            text.append(" ".join(words))
        rows.append((doc, "\n".join(text)))
    seen, want = [], {}
    for doc, text in rows:
        kept = []
        for line in text.split("\n"):
            words = line.split(" ")
            near = (_near(words, w) for w in seen)
            if not line.strip() or not (words in seen or any(near)):
                kept.append(line)
            if line.strip():
                seen.append(words)
        want[doc] = "\n".join(kept)
    odd = [(None, "a b c d a b"), (500, None)]
    frame = spark.createDataFrame(rows + odd, "doc_id bigint, text string").selectExpr("*", "0 AS lines")
    found = lines.remove_repeated_lines(frame, into="counts").collect()
    assert {r["doc_id"]: r["text"] for r in found} == want | dict(odd)
    assert lines.remove_repeated_lines(frame.limit(0), into="counts").count() == 0


@pytest.mark.parametrize("many", [1000, 3])
def test_longer_lines_may_differ_by_more_words(spark, monkeypatch, many):
    monkeypatch.setattr(lines, "_LONG_LINE", many)
    rng = random.Random(9)
    seen, rows, want = [], [], []
    for doc in range(160):
        if doc % 4 == 0:
            base = [f"w{rng.randrange(300)}" for _ in range(rng.randint(10, 70))]
        words = list(base)
        for _ in range(rng.randint(0, len(base) // 4) if doc % 4 else 0):
            at = rng.randrange(len(words))
            words[at : at + rng.randint(0, 1)] = [f"w{rng.randrange(300)}"] * rng.randint(0, 1)
        words[5:5] = ["all", "lines", "have", "this"] if doc % 3 else []
        rows.append((doc, " ".join(words)))
        want.append(int(any(words == w or _near(words, w) for w in seen)))
        seen.append(words)
    sixty = [f"v{i}" for i in range(60)]
    rows += [(900, " ".join(sixty)), (901, " ".join(["x", *sixty[1:40], "y", *sixty[41:]]))]
    found = lines.remove_repeated_lines(spark.createDataFrame(rows, "doc_id bigint, text string"))
    removed = [r[0] for r in found.orderBy("doc_id").select("lines.n_removed").collect()]
    assert removed == want + [0, 1]


def test_only_lines_that_may_be_near_are_compared(spark, monkeypatch):
    compared = []
    verified = lines._verified
    monkeypatch.setattr(lines, "_verified", lambda pairs, *rest: compared.append(pairs.count()) or verified(pairs, *rest))
    rng = random.Random(3)
    words = [[f"w{rng.randrange(400)}" for _ in range(180)] for _ in range(40)]
    words += [["x", *words[0][1:]], ["y", *words[0][1:]]]
    frame = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(words)], "doc_id bigint, text string")
    found = lines.remove_repeated_lines(frame).where("lines.n_removed > 0").select("doc_id").collect()
    assert sorted(r[0] for r in found) == [40, 41]
    assert sum(compared) < 20


def _joined_rows(plan) -> int:
    """The most rows that a join of an executed plan has made."""
    name = plan.nodeName()
    inner = [plan.executedPlan()] if name == "AdaptiveSparkPlan" else [plan.plan()] if name.endswith("QueryStage") else []
    children = plan.children()
    rows = [_joined_rows(p) for p in [*inner, *(children.apply(i) for i in range(children.size()))]]
    return max([0, *rows, plan.metrics().apply("numOutputRows").value() if "Join" in name else 0])


def test_near_copies_do_not_all_meet(spark, monkeypatch):
    made, written = [], frames._written

    def counted(frame, path):
        frame.collect()
        made.append(_joined_rows(frame._jdf.queryExecution().executedPlan()))
        return written(frame, path)

    monkeypatch.setattr(frames, "_written", counted)
    words = [f"w{i}" for i in range(30)]
    rows = [(i, " ".join([*words[: i % 30], f"x{i}", *words[i % 30 + 1 :]])) for i in range(200)]
    found = lines.remove_repeated_lines(spark.createDataFrame(rows, "doc_id bigint, text string"))
    assert found.where("lines.n_removed = 1").count() == 199
    assert 0 < max(made) < 1000


@pytest.mark.parametrize("size", [16 << 20, 3000])
def test_passages_against_all_strings(spark, monkeypatch, size):
    monkeypatch.setattr(passages, "BUCKET_BYTES", size)
    rng = random.Random(size)
    letters = "abé \n"
    common = ["".join(rng.choices(letters, k=n)) for n in (49, 50, 51, 300, 2000)]
    rows = [(d, "".join(rng.choice(common) + "".join(rng.choices(letters, k=rng.randint(0, 80))) for _ in range(3))) for d in range(30)]
    rows += [(40, "z" * 5000), (41, "z" * 60), (42, None), (43, "short"), (40, "z" * 70)]
    first: dict[bytes, int] = {}
    texts = [(d, (t or "").encode()) for d, t in rows]
    for doc, text in texts:
        for i in range(len(text) - 49):
            first[text[i : i + 50]] = min(first.get(text[i : i + 50], doc), doc)
    want = []
    for doc, text in texts:
        gone = bytearray(len(text))
        for i in range(len(text) - 49):
            if first[text[i : i + 50]] < doc:
                gone[i : i + 50] = b"\1" * 50
        kept = bytes(b for b, g in zip(text, gone) if not g)
        spans = len([s for s in bytes(gone).split(b"\0") if s])
        want.append((doc, len(text), sum(gone), spans, hashlib.sha256(kept).hexdigest(), kept))
    frame = spark.createDataFrame(rows, "doc_id bigint, text string")
    found = [(*r[:5], bytes(r[5])) for r in passages.remove_repeated_passages(frame).collect()]
    assert sorted(found) == sorted(want)
    assert passages.remove_repeated_passages(frame.limit(0)).count() == 0


@pytest.mark.parametrize("block", [1024, 8])
def test_embeddings_against_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(embeddings, "BLOCK_VECTORS", block)
    rng = np.random.default_rng(3)
    rows = []
    for centre in rng.normal(size=(25, 8)):
        for _ in range(8):
            rows.append((len(rows), (centre + rng.normal(size=8) * 0.25).tolist(), int(rng.integers(2))))
    rows += [(len(rows) + i, rows[3][1], rows[3][2]) for i in range(5)]
    n = len(rows)
    unit = np.array([r[1] for r in rows])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    label = np.array([r[2] for r in rows])
    linked = (unit @ unit.T >= 0.93) & (label[:, None] == label) & ~np.eye(n, dtype=bool)
    root = local_roots(n, *np.nonzero(linked))
    want = {i: (int(linked[i].sum()), int(root[i]), bool(root[i] == i)) for i in range(n)}
    zero, odd = [0.0] * 8, [float("nan")] + [1.0] * 7
    for vector, kind in ((None, 0), (zero, 0), (odd, 0), ([1.0, None], 0), ([1.0, 2.0], 1), ([], 1), (rows[3][1], None)):
        want[len(rows)] = (0, len(rows), True)
        rows.append((len(rows), vector, kind))
    first = len(rows)
    want |= {first: (1, first, True), first + 1: (1, first, False), first + 2: (0, first + 2, True)}
    rows += [(first + i, [x], 1) for i, x in enumerate((2.0, 5.0, -1.0))]
    frame = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, label int")
    found = embeddings.link_embeddings(frame, recall=1).collect()
    assert {r[0]: tuple(r[1:]) for r in found} == want
    assert embeddings.link_embeddings(frame.limit(0)).count() == 0


@pytest.mark.parametrize("linked_probes", [30, 10**6])
def test_embeddings_find_nearly_all_links_in_few_cells(spark, monkeypatch, linked_probes):
    """With links measured in the data, and with made-up partners where too few have links."""
    monkeypatch.setattr(embeddings, "BLOCK_VECTORS", 32)
    monkeypatch.setattr(embeddings, "LINKED_PROBES", linked_probes)
    reaches = []
    measure = embeddings.measured_reach
    monkeypatch.setattr(embeddings, "measured_reach", lambda *a: reaches.append(measure(*a)) or reaches[-1])
    rng = np.random.default_rng(4)
    centres = np.repeat(rng.normal(size=(500, 32)), 4, axis=0)
    vectors = centres + rng.normal(size=centres.shape) * 0.15
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    linked = (unit @ unit.T >= 0.93).sum(axis=1) - 1
    rows = [(i, v, "all") for i, v in enumerate(vectors.tolist())]
    frame = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, label string")
    found = {r["vec_id"]: r["n_links"] for r in embeddings.link_embeddings(frame).collect()}
    assert all(found[i] <= n for i, n in enumerate(linked.tolist()))
    assert sum(found.values()) >= 0.99 * linked.sum() > 1000
    assert 0 <= reaches[0] < embeddings.full_reach(0.93) / 2
