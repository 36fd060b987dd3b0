"""The suffix tree against one that plain Python grows from small made-up texts."""

from __future__ import annotations

import math
import tracemalloc
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from gridjobs.llm.language_model import _add_packets, _run_packets, _runs, _tally, _words, score_texts, train_language_model

SCHEMA = "doc_id bigint, text string, hash string, n string"
LIMITS = {"depth": 3, "least_count": 12, "least_seen": 3, "price": 1.0}


def _tokens(text: str | None) -> list[str | None]:
    return [None, *(text or "").lower().split(), None]


def plain_scores(training: list[str | None], texts: list[str | None], depth: int, least_count: int, least_seen: int, price: float) -> list[float]:
    """log10 probability of each text, from dictionaries of runs of words."""
    runs = [Counter() for _ in range(depth + 1)]
    for text in training:
        own = _tokens(text)
        for length in range(depth + 1):
            runs[length].update(tuple(own[i - length : i + 1]) for i in range(max(length, 1), len(own)))
    whole = sum(runs[0].values()) + len(runs[0]) + 1
    rests, shares = {}, {}

    def chance(context: tuple, word: str | None) -> float:
        if not context:
            return (runs[0][(word,)] + 1) / whole
        before = chance(context[1:], word)
        return shares.get((*context, word), 0) + rests[context] * before if context in rests else before

    for length in range(1, depth + 1):
        after = defaultdict(dict)
        for run, n in runs[length].items():
            if n >= least_seen:
                after[run[:-1]][run[-1]] = n
        for context, words in after.items():
            total = runs[length - 1][context]
            if total < least_count:
                continue
            expected = {w: chance(context[1:], w) for w in words}
            others = total - sum(words.values())
            gain = sum(n * math.log(n / total / expected[w]) for w, n in words.items())
            gain += others * math.log(others / total / (1 - sum(expected.values()))) if others else 0
            if gain >= price * (len(words) + 1):
                rests[context] = (others + len(words) * least_seen / 2) / total
                shares |= {(*context, w): (n - least_seen / 2) / total for w, n in words.items()}
    assert any(len(c) == depth for c in rests)
    scores = []
    for text in texts:
        own = _tokens(text)
        scores.append(sum(math.log10(chance(tuple(own[max(0, i - depth) : i]), own[i])) for i in range(1, len(own))))
    return scores


@pytest.fixture(scope="module")
def training():
    """Made-up texts of three phrases, with an empty, a missing and a repeated one."""
    phrases = ("left lamp in blue", "dark lamp in the", "The lamp")
    texts = [" ".join(phrases[k] for k in np.random.default_rng(i).integers(0, 3, 30)) for i in range(40)]
    return [*texts, "", None, texts[0]]


def _frame(spark, texts):
    return spark.createDataFrame([(i, t, "clash", "clash") for i, t in enumerate(texts)], SCHEMA)


@pytest.mark.parametrize("sent_share", [0.0, 0.02, 2.0])
def test_scores_equal_a_plain_tree(spark, training, sent_share):
    texts = [training[0], "left lamp in blue \n dark lamp in", "the the lamp unheard left", "unheard", "", None, "lamp " * 5_000]
    model = train_language_model(_frame(spark, training), **LIMITS, sent_share=sent_share)
    assert (len(model.sent[0]) == 0) == (sent_share == 2.0) and model.rare.isEmpty() == (sent_share == 0.0)
    scored = {r.doc_id: r.score for r in score_texts(_frame(spark, texts), model).collect()}
    assert [scored[i] for i in range(len(texts))] == pytest.approx(plain_scores(training, texts, **LIMITS), rel=1e-9)


def test_order_of_words_matters(spark):
    ordered, mixed = " ".join(["salt", "moon"] * 40), " ".join(["salt"] * 40 + ["moon"] * 40)
    model = train_language_model(_frame(spark, [ordered] * 60))
    scored = {r.doc_id: r for r in score_texts(_frame(spark, [ordered, mixed]), model).collect()}
    assert math.isclose(scored[0].base_score, scored[1].base_score) and scored[0].score > scored[1].score + 10


def test_repeated_rows_and_missing_ids_are_each_scored(spark, training):
    rows = spark.createDataFrame([(1, "left lamp"), (1, "left lamp"), (None, "left lamp"), (None, None)], "doc_id bigint, text string")
    scored = score_texts(rows, train_language_model(_frame(spark, training), **LIMITS)).collect()
    assert sorted(r.n_tokens for r in scored) == [1, 3, 3, 3] and len({round(r.score, 9) for r in scored}) == 2


def test_counting_words_takes_little_memory():
    """Tasks share an executor, so each may hold only a small part of what it counts. The words are made up."""
    batches = [pa.RecordBatch.from_pydict({"text": [f"w{i} lamp blue " * 20_000]}) for i in range(50)]
    tracemalloc.start()
    counted = sum(sum(b.column("n").to_pylist()) for b in _tally(_words)(iter(batches)))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert counted == 50 * 60_001 and peak < 60e6


@pytest.mark.parametrize("share, most_bytes", [(1.0, 6), (0.5, 13)])
def test_counted_runs_take_few_bytes(share, most_bytes):
    """Runs of words are most of what training shuffles. The words are made up."""
    words = np.random.default_rng(5).zipf(1.3, 600_000) % 50_000
    batch = pa.RecordBatch.from_pydict({"text": [" ".join(f"w{w}" for w in words)]})
    (counts,) = _tally(_words)(iter([batch]))
    common = np.sort(counts.column("shorter").to_numpy().view(np.uint64))
    common = common[: int(len(common) * share)]
    every = np.full(64, ~np.uint64(0))
    (packets,) = _tally(_runs(1, every, every), _run_packets(common, 40))(iter([batch]))
    runs = pa.Table.from_batches(_add_packets(common, 1)(iter([packets])))
    assert sum(runs.column("n").to_pylist()) == 600_001 and len(runs) == len({*zip([-1, *words], [*words, -1])})
    sent = sum(len(pa.compress(p.as_buffer(), "lz4", asbytes=True)) for c in ("context", "shorter", "n") for p in packets.column(c))
    assert sent < most_bytes * len(runs)
