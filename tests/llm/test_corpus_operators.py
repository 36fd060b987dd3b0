"""Each corpus operator against a plain computation on small made-up rows, odd rows included."""

from __future__ import annotations

import math
import re
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

from gridjobs.llm import copies, decontamination, language_model, mixing, near_copies, passages, personal_data, quality, toxicity, urls

SCHEMA = "doc_id bigint, text string, source string, row_key string, score string"


def _prose(seed: int, n: int) -> list[str]:
    return [f"w{i}" for i in np.random.default_rng(seed).integers(0, 400, n)]


@pytest.fixture(scope="module")
def rows():
    """Made-up texts: copies, near copies, a shared passage, nulls, blanks, a long text."""
    base, passage = _prose(1, 120), _prose(2, 50)
    near = [*base[:60], "changed", *base[61:]]
    texts = [
        " ".join(base), " ".join(base).upper(), " ".join(near), "\n".join(base), None, "", " \t\n", "one two", "ONE  two",
        " ".join(_prose(3, 80) + passage + _prose(4, 10)), " ".join(passage + _prose(5, 30)), " ".join(["again"] * 90),
        " ".join(_prose(6, 30_000)), "é ñ ß " * 20, "Mail a.b@c.org or +1 (555) 010-9999.",
    ]
    return [(i, t, ("a", "b", None)[i % 3], "clash", "clash") for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def documents(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_covers_hold_every_difference():
    for period, residues in passages.COVERS.items():
        assert {(a - b) % period for a in residues for b in residues} == set(range(period))


def test_repeated_passages(documents, rows, empty):
    words = {i: (t or "").split() for i, t, *_ in rows}
    for i, t, *_ in rows:
        words[i] = (t or "").encode().split()
    windows = Counter(tuple(w[k : k + 35]) for w in words.values() for k in range(len(w) - 34))
    for row in passages.remove_repeated_passages(documents).collect():
        own = words[row.doc_id]
        gone = {p for k in range(len(own) - 34) if windows[tuple(own[k : k + 35])] > 1 for p in range(k, k + 35)}
        kept = b" ".join(w for p, w in enumerate(own) if p not in gone).decode()
        assert (row.n_words, row.n_removed, row.kept_text) == (len(own), len(gone), kept)
    assert passages.remove_repeated_passages(empty).count() == 0


def test_exact_copies(documents, rows, empty):
    groups: dict[bytes, list[int]] = {}
    for i, t, *_ in rows:
        groups.setdefault((t or "").encode().lower(), []).append(i)
    want = {(i, max(g), len(g), i == max(g), sha256(t).digest()) for t, g in groups.items() for i in g}
    assert {(r.doc_id, r.keep_id, r.group_size, r.kept, bytes(r.digest)) for r in copies.find_copies(documents).collect()} == want
    assert copies.find_copies(empty).count() == 0


def test_cuckoo_index_inserts_deletes_and_grows():
    index, digests = copies.CuckooIndex(buckets=2), [sha256(str(i).encode()).digest() for i in range(3_000)]
    for i, d in enumerate(digests):
        index.insert(copies.Live(d, i, 1))
    assert all(index.find(d).keep_id == i for i, d in enumerate(digests)) and index.size == 3_000
    assert all(index.delete(d) for d in digests[::2]) and not index.delete(digests[0])
    assert [index.find(d) is None for d in digests] == [i % 2 == 0 for i in range(3_000)]


def test_near_copies(documents, rows, empty):
    sets = {}
    for i, t, *_ in rows:
        w = (t or "").encode().lower().split()
        sets[i] = {tuple(w[k : k + 5]) for k in range(len(w) - 4)} or ({tuple(w)} if w else set())
    group = {i: i for i in sets}
    for _ in sets:
        for i, a in sets.items():
            for j, b in sets.items():
                if a and len(a & b) >= 0.8 * len(a | b):
                    group[i] = group[j] = min(group[i], group[j])
    found = near_copies.link_near_copies(documents).collect()
    assert {(r.doc_id, r.n_shingles, r.component_id) for r in found} == {(i, len(s), group[i]) for i, s in sets.items()}
    assert near_copies.link_near_copies(empty).count() == 0


def test_unrelated_sets_share_single_shingles_but_hardly_a_pair():
    """Made-up sets: each takes a third of its shingles from a pool that all share; the last two differ in four."""
    random = np.random.default_rng(11)
    pool = random.integers(0, 2**56, 3_000, dtype=np.uint64)
    sets = [np.unique(np.concatenate([random.choice(pool, 60, replace=False), random.integers(0, 2**56, 120, dtype=np.uint64)])) for _ in range(60)]
    sets.append(np.unique(np.concatenate([sets[-1][2:], random.integers(0, 2**20, 2, dtype=np.uint64)])))
    cuts = np.cumsum([0, *map(len, sets)])

    def tied(first):
        keys, at = first(np.concatenate(sets), cuts, 8_500)
        own = [set(keys[(at >= a) & (at < b)].tolist()) for a, b in zip(cuts, cuts[1:])]
        return {(i, j) for i in range(len(own)) for j in range(i) if own[i] & own[j]}

    single, pairs = tied(near_copies.first_single), tied(near_copies.first_pairs)
    assert (60, 59) in pairs
    assert len(pairs) * 10 < len(single)


@pytest.mark.parametrize("percent", [7_500, 8_000, 8_500, 9_500])
def test_similar_sets_share_a_pair(percent):
    """Differences stand between the first common shingles, where they part most pairs."""
    for common in range(1, 60):
        for a, b in ((a, b) for a in range(12) for b in range(12)):
            if not a + b or common * 10_000 < percent * (common + a + b):
                continue
            apart = [1] * a + [2] * b
            sides = np.array([s for i in range(common) for s in (0, *apart[i : i + 1])] + apart[common:])
            values = np.arange(1, len(sides) + 1, dtype=np.uint64) << np.uint64(40)
            one, other = (near_copies.first_pairs(v, np.array([0, len(v)]), percent)[0] for v in (values[sides != 2], values[sides != 1]))
            assert np.intersect1d(one, other).size, (common, a, b)


def test_spanning_links_connect_what_links_connect():
    random = np.random.default_rng(7)
    base = np.arange(40)
    sets = [np.unique(np.where(random.random(40) < 0.08, random.integers(100, 900, 40), base + 1000 * (i % 3))).astype(np.uint64) for i in range(60)]
    linked = [[len(np.intersect1d(a, b)) * 100 >= 80 * len(np.union1d(a, b)) for b in sets] for a in sets]

    def groups(pairs):
        label = list(range(len(sets)))
        for _ in sets:
            for a, b in pairs:
                label[a] = label[b] = min(label[a], label[b])
        return label

    pairs = near_copies.spanning_links(sets, 8_000)
    assert all(linked[a][b] for a, b in pairs)
    assert groups(pairs) == groups([(a, b) for a in range(60) for b in range(60) if linked[a][b]])


def test_contained_items(spark, documents, rows, empty):
    long = rows[12][1].split()
    items = [(1, " ".join(long[500:540])), (2, " ".join([*long[900:930], "other"])), (3, " ".join(_prose(9, 40))), (4, "too short"), (5, None)]
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    found = {(r.doc_id, r.item_id) for r in decontamination.find_contained_items(documents, benchmark).collect()}
    assert found == {(12, 1), (12, 2)}
    assert decontamination.find_contained_items(empty, benchmark).count() == 0
    assert decontamination.find_contained_items(documents, benchmark.limit(0)).count() == 0


def test_mix_meets_targets(documents, rows, empty):
    mix = mixing.mix_sources(documents).collect()
    assert {r.doc_id: r["size"] for r in mix} == {i: len((t or "").encode().split()) for i, t, *_ in rows}
    for source in ("a", "b", None):
        own = [r for r in mix if r.source == source]
        assert abs(sum(r.taken for r in own) - own[0].target) <= 1
        assert own[0].target <= 3 * own[0].source_size and all(0 <= r.taken <= 3 * r["size"] for r in own)
    again = mixing.mix_sources(documents.repartition(3)).collect()
    assert {r.doc_id: r.taken for r in mix} == {r.doc_id: r.taken for r in again}
    assert mixing.mix_sources(empty).count() == 0


def test_personal_data_equals_the_patterns():
    patterns = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+){3}",
                "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}

    def valid(kind, text):
        digits = re.sub("[^0-9]", "", text)
        return {"email": lambda: True, "ip": lambda: all(int(p) <= 255 for p in text.split(".")),
                "card": lambda: 13 <= len(digits) <= 19 and personal_data.passes_luhn(digits), "phone": lambda: 9 <= len(digits) <= 15}[kind]()

    random = np.random.default_rng(3)
    for _ in range(20_000):  # made-up strings of the characters that matter
        text = "".join(random.choice(list("0123456789..  --++@@aé()x4444111"), random.integers(0, 45)))
        want = [(k, *m.span()) for k, p in patterns.items() for m in re.finditer(p, text) if valid(k, m[0])]
        assert [s for s in personal_data.find_personal_data(text) if s[0] in patterns] == want


def test_language_model_counts_and_sums(documents, rows, empty):
    model = language_model.train_language_model(documents)
    tokens = {i: [*(t or "").encode().lower().split(), None] for i, t, *_ in rows}
    counts = Counter(t for own in tokens.values() for t in own)
    total = sum(counts.values()) + len(counts) + 1
    scored = language_model.score_texts(documents, model).collect()
    assert len(scored) == len(rows)
    for row in scored:
        own = tokens[row.doc_id]
        assert (row.n_tokens, row.n_known) == (len(own), len(own))
        assert math.isclose(row.base_score, sum(math.log10((counts[t] + 1) / total) for t in own), rel_tol=1e-9)
        assert row.score < 0
    unknown = language_model.score_texts(documents, language_model.train_language_model(empty)).collect()
    assert all(r.n_known == 0 and math.isfinite(r.score) for r in unknown)


def test_quality_learns_without_bad_labels(spark):
    rows = [(i, " ".join(_prose(i, 60)) + "." if i % 4 else " ".join(f"{w}$$$" for w in _prose(i, 60))) for i in range(400)]
    documents = spark.createDataFrame([*rows, (1000, None)], "doc_id bigint, text string")
    labels = documents.select("doc_id", F.lit(1).alias("label")).where("doc_id < 200 and doc_id % 4 <> 0")
    scores = quality.score_quality(documents, quality.train_quality(documents, labels)).where("doc_id between 200 and 399").collect()
    assert np.mean([(r.score >= 0.7) == (r.doc_id % 4 != 0) for r in scores]) > 0.95


def test_quality_estimates_the_share_of_good_texts():
    random = np.random.default_rng(5)
    for share in (0.3, 0.6, 0.9):
        good = random.normal(1.5, 1, (2_000, quality.N_FEATURES))
        mixed = np.where(random.random((4_000, 1)) < share, random.normal(1.5, 1, (4_000, quality.N_FEATURES)), random.normal(0, 1, (4_000, quality.N_FEATURES)))
        assert abs(quality.estimate_prior(good, mixed) - share) < 0.05
    assert quality.estimate_prior(good[:0], mixed) == 0.5


def test_toxicity_finds_the_sentence(spark):
    rows = [(i, ". ".join(" ".join(_prose(i * 9 + k, 12)) for k in range(5)) + (". You utter madeupslur now" if i % 5 == 0 else "")) for i in range(400)]
    documents = spark.createDataFrame([*rows, (1000, None)], "doc_id bigint, text string")
    labels = documents.select("doc_id", (F.col("doc_id") % 5 == 0).cast("int").alias("label")).where("doc_id < 200")
    for row in toxicity.score_toxicity(documents, toxicity.train_toxicity(documents, labels)).where("doc_id >= 200").collect():
        toxic = row.doc_id < 1000 and row.doc_id % 5 == 0
        assert (row.score >= 0.5) == toxic and (not toxic or "madeupslur" in row.offending[-1])


def test_url_rules_and_classifier(spark):
    cases = {  # made-up urls
        "http://Sub.Example.NET/en/1?q=/": ("sub.example.net", "/en/1", "example.net/en/", "allow"),
        "https://a.net/x#y": ("a.net", "/x", "net/", "block"), "http://example.com/de/": ("example.com", "/de/", "example.com/de/", "block"),
        "x://notexample.com/de/": ("notexample.com", "/de/", None, None), "no scheme": ("", "", None, None), None: ("", "", None, None),
        "http://cheap-casino-pills.com/en/1": ("cheap-casino-pills.com", "/en/1", None, "block"), "http://library.com/en/1": ("library.com", "/en/1", None, "allow"),
    }
    pages = spark.createDataFrame(list(enumerate(cases)), "page_id bigint, url string")
    for row, want in zip(sorted(urls.judge_urls(pages).collect()), cases.values()):
        assert (row.host, row.path, row.rule) == want[:3] and want[3] in (None, row.verdict)


def test_url_classifier_on_unseen_hosts(spark):
    precision, recall = urls.unseen_host_rates(urls.labelled_urls())
    assert precision > 0.7 and recall > 0.7, (precision, recall)
    assert urls.judge_urls(spark.createDataFrame([], "page_id bigint, url string")).count() == 0


def test_long_runs_of_numbers_are_read_once():
    from time import perf_counter

    def seconds(text: str) -> float:
        began = perf_counter()
        personal_data.find_personal_data(text)
        return perf_counter() - began

    for part in ("12  34  ", "1", "1.2.3.", "+1 "):
        assert seconds(part * 40_000) < 20 * seconds(part * 10_000) + 1
