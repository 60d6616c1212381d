"""Score documents with a classifier chain trained on labelled documents.

Each category of the chain has a linear model over hashed character runs and words, chosen by how strongly they
go with the label. A later model also sees the probabilities of the categories before it. While training, these
come from models that haven't seen the document (out-of-fold), so the chain learns to rely on them no more than
it can when scoring.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermalake.llm.memory import tidy
from thermalake.llm.spans import batches_of, mix, piece_hashes, utf8_buffer
from thermalake.llm.words import text_of

FEATURE_BITS = 20
#: A feature must occur in so many of the documents it is chosen from.
LEAST_DOCS = 5
_LETTER = np.zeros(256, bool)
_LETTER[[*range(ord("a"), ord("z") + 1), *range(128, 256)]] = True


def text_features(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, list[tuple[np.ndarray, np.ndarray]]]]:
    """For runs of texts in small letters: their byte offsets, and hashed features with the bytes where they start.

    Features are runs of three and of six bytes, and whole words.
    """
    data, offsets = utf8_buffer(column)
    shift = np.uint64(64 - FEATURE_BITS)
    for first, last in batches_of(offsets, 1 << 18):
        raw, at = data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        wide, found = raw.astype(np.uint64), []
        for width in (3, 6):
            if len(raw) < width:
                continue
            value = np.full(len(raw) - width + 1, width, np.uint64)
            for k in range(width):
                value = (value << np.uint64(8)) | wide[k : len(raw) - width + 1 + k]
            inside = np.ones(len(raw) + 1, bool)
            for k in range(1, width):
                inside[np.maximum(at[1:] - k, 0)] = False
            starts = np.flatnonzero(inside[: len(value)])
            found.append((starts, (mix(value)[starts] >> shift).astype(np.int64)))
        letter = np.concatenate([[False], _LETTER[raw], [False]])
        cut = np.zeros(len(raw) + 1, bool)
        cut[at] = True
        starts = np.flatnonzero(letter[1:-1] & (~letter[:-2] | cut[:-1]))
        ends = np.flatnonzero(letter[1:-1] & (~letter[2:] | cut[1:])) + 1
        found.append((starts, (piece_hashes(raw, starts, ends) >> shift).astype(np.int64)))
        yield first, last, at, found


def _present(column: pa.Array, wanted: np.ndarray | None = None) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """For runs of texts: the distinct (text, feature) pairs, of the wanted features only if given."""
    for first, last, at, found in text_features(column):
        keys = []
        for starts, features in found:
            hit = slice(None) if wanted is None else np.flatnonzero(wanted[features])
            owner = np.searchsorted(at[:-1], starts[hit], side="right") - 1
            keys.append((owner << FEATURE_BITS) | features[hit])
        keys = np.unique(np.concatenate(keys))
        yield first, last, keys >> FEATURE_BITS, keys & ((1 << FEATURE_BITS) - 1)


def _select(owner: np.ndarray, feature: np.ndarray, label: np.ndarray, rows: np.ndarray, n_features: int) -> np.ndarray:
    """The features that depart most from independence of the label (signed chi-square, positive side first)."""
    used = rows[owner]
    seen = np.bincount(feature[used], minlength=1 << FEATURE_BITS).astype(float)
    hits = np.bincount(feature[used & label[owner]], minlength=1 << FEATURE_BITS)
    n, share = rows.sum(), label[rows].mean()
    spread = seen * (1 - seen / n) * share * (1 - share)
    score = np.where(seen >= LEAST_DOCS, (hits - seen * share) ** 2 / np.maximum(spread, 1e-9), 0)
    best = np.argsort(-score, kind="stable")[:n_features]
    return np.sort(best[score[best] > 10])


def _fit(x: np.ndarray, y: np.ndarray, penalty: float = 1.0, steps: int = 150) -> np.ndarray:
    """Weights of a logistic regression (the last is the constant), by accelerated gradient steps."""
    n = max(len(y), 1)
    rate = 1.0 / (0.25 * max(1.0, np.linalg.norm(x, 2) ** 2 / n if x.size else 1.0) + penalty / n)
    w = ahead = np.zeros(x.shape[1], np.float32)
    for t in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ ahead, -30, 30)))
        gradient = x.T @ (p - y) / n
        gradient[:-1] += penalty / n * ahead[:-1]
        new = (ahead - rate * gradient).astype(np.float32)
        ahead, w = new + (t / (t + 3)) * (new - w), new
    return w


def _columns(owner: np.ndarray, feature: np.ndarray, chosen: np.ndarray, earlier: np.ndarray) -> np.ndarray:
    """Presence of the chosen features, then the earlier probabilities and the constant."""
    place = np.full(1 << FEATURE_BITS, -1)
    place[chosen] = np.arange(len(chosen))
    x = np.zeros((len(earlier), len(chosen) + earlier.shape[1] + 1), np.float32)
    hit = place[feature] >= 0
    x[owner[hit], place[feature[hit]]] = 1
    x[:, len(chosen) : -1] = earlier
    x[:, -1] = 1
    return x


def _probability(x: np.ndarray, w: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))


def fit_chain(owner: np.ndarray, feature: np.ndarray, labels: np.ndarray, folds: np.ndarray, n_features: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each category (column of ``labels``) the chosen features and the weights."""
    earlier, chain = np.zeros((len(labels), 0), np.float32), []
    for c in range(labels.shape[1]):
        label, unseen = labels[:, c], np.zeros(len(labels), np.float32)
        for fold in range(folds.max(initial=-1) + 1):
            rows = folds != fold
            if rows.all() or not rows.any():
                continue
            chosen = _select(owner, feature, label, rows, n_features)
            x = _columns(owner, feature, chosen, earlier)
            unseen[~rows] = _probability(x[~rows], _fit(x[rows], label[rows].astype(np.float32)))
        every = np.ones(len(labels), bool)
        chosen = _select(owner, feature, label, every, n_features) if len(labels) else np.zeros(0, np.int64)
        chain.append((chosen, _fit(_columns(owner, feature, chosen, earlier), label.astype(np.float32))))
        earlier = np.column_stack([earlier, unseen])
    return chain


def train_chain(labelled: DataFrame, categories: list[str], n_features: int = 256, n_folds: int = 3) -> bytes:
    """Train on ``labelled`` (``text`` and a 0/1 column for each category), which must be a bounded sample.

    One task trains; equal texts share a fold. Without rows every probability is one half.
    """
    fold = F.pmod(F.xxhash64(text_of()), F.lit(n_folds)).cast("int")

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        owners, features, labels, folds, n = [np.zeros(0, np.int32)], [np.zeros(0, np.int32)], [np.zeros((0, len(categories)), bool)], [np.zeros(0, np.int32)], 0
        for batch in batches:
            for first, _, owner, feature in _present(batch["text"]):
                owners.append((owner + n + first).astype(np.int32))
                features.append(feature.astype(np.int32))
            labels.append(np.column_stack([batch[c].to_numpy(zero_copy_only=False) for c in categories]).astype(bool))
            folds.append(batch["fold"].to_numpy())
            n += len(batch)
        seen = np.zeros(1 << FEATURE_BITS, np.int64)
        for feature in features:
            seen += np.bincount(feature, minlength=len(seen))
        for i, feature in enumerate(features):  # rare features are never chosen; dropping them here saves memory
            often = seen[feature] >= LEAST_DOCS
            owners[i], features[i] = owners[i][often], feature[often]
        owner, feature = np.concatenate(owners), np.concatenate(features)
        owners.clear()
        features.clear()
        chain = fit_chain(owner, feature, np.concatenate(labels), np.concatenate(folds), n_features)
        yield pa.RecordBatch.from_pydict({"model": [pickle.dumps(chain)]})

    given = labelled.select(F.lower(text_of()).alias("text"), fold.alias("fold"), *[F.coalesce(F.col(c), F.lit(0)).cast("int").alias(c) for c in categories])
    trained = given.coalesce(1).mapInArrow(tidy(train), "model binary").first()
    if trained is None:
        none = np.zeros(0, np.int64)
        return pickle.dumps(fit_chain(none, none, np.zeros((0, len(categories)), bool), none, n_features))
    return bytes(trained.model)


def score_documents(docs: DataFrame, model: bytes, categories: list[str]) -> DataFrame:
    """``doc_id``, ``text_key`` (hash of the text) and a probability for each category, for every document."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chain = pickle.loads(model)
        wanted = np.zeros(1 << FEATURE_BITS, bool)
        for chosen, _ in chain:
            wanted[chosen] = True
        for batch in batches:
            for first, last, owner, feature in _present(batch["text"], wanted):
                found = np.zeros((last - first, 0), np.float32)
                for chosen, weights in chain:
                    found = np.column_stack([found, _probability(_columns(owner, feature, chosen, found), weights)])
                part = batch.slice(first, last - first)
                yield pa.RecordBatch.from_arrays([part["doc_id"], part["text_key"], *[pa.array(p.astype(np.float64)) for p in found.T]], ["doc_id", "text_key", *categories])

    kind = docs.schema["doc_id"].dataType.simpleString()
    given = docs.select("doc_id", F.xxhash64(text_of()).alias("text_key"), F.lower(text_of()).alias("text"))
    return given.mapInArrow(tidy(score), f"doc_id {kind}, text_key long, " + ", ".join(f"{c} double" for c in categories))


def judge_toxicity(docs: DataFrame, labels: DataFrame, sample_docs: int = 6000, threshold: float = 0.5) -> DataFrame:
    """``doc_id``, ``text_key``, the probabilities ``low_quality`` and ``toxic``, and ``kept`` for every document.

    The chain is trained on about ``sample_docs`` labelled documents, taken by a hash of their id; everything is
    scored whole. A document is kept while ``toxic`` stays under ``threshold``. Null texts are scored as empty
    ones; unlabelled and repeated rows keep a row each; conflicting labels all count.
    """
    categories = ["low_quality", "toxic"]
    one_in = max(1, -(-labels.count() // sample_docs))
    sample = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(one_in)) == 0).select("doc_id", (1 - F.col("quality")).alias("low_quality"), "toxic").limit(2 * sample_docs)
    labelled = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").limit(2 * sample_docs)
    scored = score_documents(docs, train_chain(labelled, categories), categories)
    return scored.withColumn("kept", F.col("toxic") < threshold)
