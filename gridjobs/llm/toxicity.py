"""Toxicity of documents and of their sentences, learned from document labels.

Multiple-instance learning: a document is toxic if any of its sentences is. Each
sentence gets a probability from the words in it, a document the noisy-or of its
sentences, and the word weights are trained so that the documents' probabilities
meet their labels. Sentence scores, for which no labels exist, then locate the
offending passages.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from gridjobs.llm.quality import sample_ids
from gridjobs.llm.words import find_words, hash_ranges, mix, text_slices

# Beginnings of words, in bytes, that count as words too: they tie inflected forms together.
STEMS = (4, 5, 6)

# Everything but letters, digits and the bytes of non-ASCII characters.
_BETWEEN = np.ones(256, dtype=bool)
_BETWEEN[list(b"0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz") + list(range(128, 256))] = False
_STOPS = np.zeros(256, dtype=bool)
_STOPS[list(b".!?\n")] = True


class Sentences(NamedTuple):
    """Terms with their sentences; the sentences' documents and byte ranges."""

    word: np.ndarray
    sentence: np.ndarray
    doc: np.ndarray
    start: np.ndarray
    end: np.ndarray


def find_sentences(data: np.ndarray, offsets: np.ndarray) -> Sentences:
    words = find_words(data, offsets, lower=True, separators=_BETWEEN)
    stops = np.cumsum(_STOPS[data])[words.start] if len(words.start) else words.start
    doc = np.repeat(np.arange(len(offsets) - 1), np.diff(words.first))
    new = np.ones(len(doc), dtype=bool)
    new[1:] = (stops[1:] != stops[:-1]) | (doc[1:] != doc[:-1])
    last = np.append(new[1:], True)[: len(doc)]
    sentence, terms = np.cumsum(new) - 1, [words.hash]
    owners = [sentence]
    for size in STEMS:
        long = words.end - words.start > size
        terms.append(mix(hash_ranges(words.data, words.start[long], words.start[long] + size)))
        owners.append(sentence[long])
    return Sentences(np.concatenate(terms), np.concatenate(owners), doc[new], words.start[new], words.end[last])


def _once(term: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct pairs."""
    at = np.unique(term + mix(owner.astype(np.uint64)), return_index=True)[1]
    return term[at], owner[at]


class ToxicityModel(NamedTuple):
    words: np.ndarray
    weights: np.ndarray
    bias: float

    def sentence_odds(self, sentences: Sentences) -> np.ndarray:
        at = np.minimum(np.searchsorted(self.words, sentences.word), len(self.words) - 1)
        known = self.words[at] == sentences.word
        # a word counts once in a sentence
        pairs = np.unique(sentences.sentence[known] * len(self.words) + at[known])
        sentence, at = np.divmod(pairs, len(self.words))
        return self.bias + np.bincount(sentence, self.weights[at], len(sentences.doc))

    @staticmethod
    def score(sentences: Sentences, odds: np.ndarray, n_docs: int) -> np.ndarray:
        """The noisy-or of each document's sentences; 0 without any."""
        return -np.expm1(-np.bincount(sentences.doc, np.logaddexp(0, odds), n_docs))


def fit_toxicity(word: np.ndarray, sentence: np.ndarray, doc: np.ndarray, toxic: np.ndarray, weight: np.ndarray,
                 least_docs: int = 4, evidence: float = 20.0, rounds: int = 300, rate: float = 0.1, decay: float = 1e-5) -> ToxicityModel:
    """Trains on documents whose words, sentences and labels are given.

    word and sentence are parallel; doc[s] is the document of sentence s, toxic[d]
    its label and weight[d] its weight. Words enter the model when at least
    `least_docs` documents hold them and toxic documents hold them so much more often
    that the chi-square statistic reaches `evidence`. Adam steps minimise the log
    loss of the noisy-or."""
    word, sentence = _once(word, sentence)
    in_docs, of_doc = _once(word, doc[sentence])
    vocabulary, place, n_docs = np.unique(in_docs, return_inverse=True, return_counts=True)
    n_toxic = np.bincount(place, toxic[of_doc], len(vocabulary))
    share = toxic.mean() if len(toxic) else 0.0
    expected = n_docs * share
    chi_square = (n_toxic - expected) ** 2 / np.maximum(expected * (1 - share) * (1 - n_docs / max(len(toxic), 1)), 1e-9)
    vocabulary = vocabulary[(n_docs >= least_docs) & (n_toxic > expected) & (chi_square >= evidence)]
    if not len(vocabulary):
        vocabulary = np.zeros(1, dtype=np.uint64)
    at = np.minimum(np.searchsorted(vocabulary, word), len(vocabulary) - 1)
    known = vocabulary[at] == word
    at, sentence = at[known], sentence[known]
    w, b = np.zeros(len(vocabulary)), -5.0
    m, v = np.zeros(len(w) + 1), np.zeros(len(w) + 1)
    weight = weight / max(weight.sum(), 1e-9)
    for t in range(1, rounds + 1):
        odds = b + np.bincount(sentence, w[at], len(doc))
        none = np.bincount(doc, np.logaddexp(0, odds), len(toxic))
        # d loss / d odds: p for a clean document, -p * P(none toxic) / P(any toxic) for a toxic one
        pull = np.where(toxic, -1 / np.maximum(np.expm1(np.minimum(none, 50)), 1e-6), 1) * weight
        slope = pull[doc] * np.exp(-np.logaddexp(0, -odds))
        slope = np.append(np.bincount(at, slope[sentence], len(w)) + decay * w, slope.sum())
        m, v = 0.9 * m + 0.1 * slope, 0.999 * v + 0.001 * slope**2
        step = rate * (m / (1 - 0.9**t)) / (np.sqrt(v / (1 - 0.999**t)) + 1e-8)
        w, b = w - step[:-1], b - step[-1]
    return ToxicityModel(vocabulary, w, float(b))


def train_toxicity(documents: DataFrame, labels: DataFrame, max_toxic: int = 2_000, max_clean: int = 4_000) -> ToxicityModel:
    """Learns from documents with a label: `labels` holds doc_id and label (1 toxic, 0 clean).

    Training reads at most max_toxic and max_clean documents, chosen by a hash of
    their ids, and weighs them by the share of toxic labels. Without toxic
    documents every text scores near 0."""
    known = labels.where("label is not null")
    rate = known.agg(F.avg(F.col("label").cast("double"))).first()[0] or 0.0
    chosen = sample_ids(known.where("label = 1"), max_toxic).withColumn("toxic", F.lit(True)).union(
        sample_ids(known.where("label = 0"), max_clean).withColumn("toxic", F.lit(False)))
    rows = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select(
        F.xxhash64("doc_id").alias("at"), F.coalesce(F.col("text"), F.lit("")).alias("text"), "toxic").collect()
    rows.sort()
    texts = pa.RecordBatch.from_arrays([pa.array([r.text for r in rows], pa.large_string())], ["text"])
    toxic = np.array([r.toxic for r in rows], dtype=bool)
    words, owners, docs, n_sentences = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], 0
    for i, _, data, offsets in text_slices(texts):
        found = find_sentences(data, offsets)
        words.append(found.word)
        owners.append(found.sentence + n_sentences)
        docs.append(found.doc + i)
        n_sentences += len(found.doc)
    weight = np.where(toxic, rate / max(toxic.sum(), 1), (1 - rate) / max((~toxic).sum(), 1))
    return fit_toxicity(np.concatenate(words), np.concatenate(owners), np.concatenate(docs), toxic, weight)


def score_toxicity(documents: DataFrame, model: ToxicityModel, threshold: float = 0.5) -> DataFrame:
    """One row per row of `documents`: doc_id, score, offending.

    score is the probability that the text is toxic, 0 for null and empty texts;
    offending lists the sentences that reach `threshold` on their own. Other columns
    are ignored."""
    id_type = documents.schema["doc_id"].dataType.simpleString()

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        least = np.log(threshold / (1 - threshold))
        for batch in batches:
            scores, offending = [np.zeros(0)], []
            for i, j, data, offsets in text_slices(batch):
                sentences = find_sentences(data, offsets)
                odds = model.sentence_odds(sentences)
                scores.append(model.score(sentences, odds, j - i))
                spans: list[list[str]] = [[] for _ in range(j - i)]
                for k in np.flatnonzero(odds >= least):
                    spans[sentences.doc[k]].append(data[sentences.start[k] : sentences.end[k]].tobytes().decode("utf-8", "replace"))
                offending += spans
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.concatenate(scores)), pa.array(offending, pa.list_(pa.string()))], ["doc_id", "score", "offending"])

    return documents.select("doc_id", "text").mapInArrow(score, f"doc_id {id_type}, score double, offending array<string>")
