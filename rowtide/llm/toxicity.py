"""Toxicity scoring with a bidirectional recurrent network over word and character features.

The network scores overlapping windows of a text and takes the maximum as the text's score, so
abuse at the end of a long document counts as much as at the start of a short one. Labels are
document-level, so training uses each document's current highest-scoring window.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowtide.llm.arrays import find_run_starts, sliding_windows
from rowtide.llm.embeddings import (
    FEATURE_KINDS,
    WIDTH,
    Embedding,
    compute_document_frequencies,
)
from rowtide.llm.recurrent import Adam, AttentiveGru, sigmoid
from rowtide.llm.tasks import (
    Columns,
    select_id_and_text,
    map_texts,
    checkpoint,
    make_text_udf,
)
from rowtide.llm.words import EncodedWords, normalize_texts

_BATCH_SIZE = 512


@dataclass(frozen=True)
class TrainingConfig:
    """Network dimensions, training schedule and training data limits.

    Up to ``sample_documents`` untruncated texts and ``sample_bytes`` bytes are sampled per label,
    by text hash. Among the words and n-grams that occur in at least three sampled texts, the
    ``max_features`` most frequent get an embedding.
    """

    sample_documents: int = 2000
    sample_bytes: int = 8 << 20
    max_features: int = 300_000
    window: int = 96
    stride: int = 76
    hidden: int = 8
    passes: int = 2
    steps_per_pass: int = 120
    windows_per_label: int = 32
    learning_rate: float = 0.02
    embedding_rate: float = 0.1
    seed: int = 0


def fit_toxicity(
    documents: DataFrame, labels: DataFrame, settings: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Train a classifier on the texts whose ``doc_id`` has ``toxic`` 0 or 1 in ``labels``.

    The text is the only model input. Null ids, other label values and texts without words are
    ignored. Identical texts are deduplicated, and an id with conflicting labels is treated as
    toxic. If either class is missing, the model scores every text 0.
    """
    sample, class_counts = _sample_training_data(documents, labels, settings)
    examples = sample.toArrow().sort_by("text")
    texts = [examples.filter(pc.field("toxic") == label)["text"] for label in (0, 1)]
    words = [
        EncodedWords.of(normalize_texts(subset.combine_chunks())) for subset in texts
    ]
    if not all(subset.lengths.any() for subset in words):
        return ToxicityModel(settings, [], None)

    rng = np.random.default_rng(settings.seed)
    feature_counts = _count_features(sample, settings.max_features)
    embeddings = [
        Embedding(kind, counts, len(texts[1]) / len(examples), rng)
        for kind, counts in zip(FEATURE_KINDS, feature_counts)
    ]
    network = AttentiveGru(WIDTH * len(embeddings), settings.hidden, rng)
    model = ToxicityModel(settings, embeddings, network)
    _train(
        model,
        [_TextWindows(model, subset, label) for label, subset in enumerate(words)],
        rng,
    )
    # Training batches are class-balanced, so correct the bias for the true class prior.
    network.weights["bias"] += np.float32(np.log(class_counts[1] / class_counts[0]))
    return model


def score_toxicity(
    documents: DataFrame, model: ToxicityModel, column: str = "score"
) -> DataFrame:
    """Add a toxicity score from 0 to 1 as ``column``, replacing any column of that name.

    Null texts and texts without letters or digits score 0. Texts are never truncated, and each row
    is scored independently, regardless of its id. Empty input produces an empty result.
    """
    score_udf = make_text_udf(documents.sparkSession, model.score, "double")
    return documents.withColumn(column, score_udf("text"))


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = 0.3
) -> DataFrame:
    """Return the rows that score below ``threshold``, unchanged and without a shuffle."""
    score_udf = make_text_udf(documents.sparkSession, model.score, "double")
    return documents.filter(score_udf("text") < threshold)


@dataclass(frozen=True)
class ToxicityModel:
    """A trained classifier. Its size is bounded by ``settings.max_features``."""

    settings: TrainingConfig
    embeddings: list[Embedding]
    network: AttentiveGru | None

    def score(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is toxic."""
        max_logits = np.full(len(texts), -np.inf)
        if self.network is not None:
            windows = _TextWindows(self, EncodedWords.of(normalize_texts(texts)))
            np.maximum.at(max_logits, windows.text, windows.logits())
        return sigmoid(max_logits)


class _TextWindows:
    """Sliding windows over a batch of texts.

    Set ``label`` to the texts' class if they are included in the model's feature counts.
    """

    def __init__(
        self, model: ToxicityModel, words: EncodedWords, label: int | None = None
    ) -> None:
        self.model = model
        self.label = label
        self._codes = words.codes
        size = model.settings.window
        stride = model.settings.stride
        self.text, self._start, self._length = sliding_windows(
            words.lengths, size, stride
        )
        self.lookups = [
            embedding.look_up(words.vocabulary) for embedding in model.embeddings
        ]

    def words(self, indices: np.ndarray | slice) -> tuple[np.ndarray, np.ndarray]:
        """Return the selected windows' word ids by time step, and a mask of non-padding steps."""
        step = np.arange(self.model.settings.window)[:, None]
        mask = step < self._length[indices]
        return self._codes[self._start[indices] + step * mask], mask

    def logits(self, untrained: bool = False) -> np.ndarray:
        """Return each window's logit, or a score based on feature counts if ``untrained``."""
        pairs = zip(self.model.embeddings, self.lookups)
        vectors = [embedding.vectors(lookup, self.label) for embedding, lookup in pairs]
        word_vectors = np.concatenate(vectors).T.copy()
        logits = np.empty(len(self.text))
        for start in range(0, len(logits), _BATCH_SIZE):
            batch = slice(start, start + _BATCH_SIZE)
            word_ids, mask = self.words(batch)
            inputs = _build_inputs(word_vectors, word_ids, mask)
            if untrained:
                logits[batch] = (inputs[:, ::WIDTH] ** 4).sum(axis=(0, 1))
            else:
                logits[batch] = self.model.network.logits(inputs, mask)
        return logits

    def worst(self, untrained: bool) -> np.ndarray:
        """Return the index of each text's highest-scoring window."""
        order = np.lexsort((-self.logits(untrained), self.text))
        return order[find_run_starts(self.text[order])]


def _build_inputs(
    word_vectors: np.ndarray, word_ids: np.ndarray, mask: np.ndarray
) -> np.ndarray:
    inputs = np.ascontiguousarray(np.take(word_vectors, word_ids, axis=0).mT)
    inputs *= mask[:, None]
    return inputs


def _train(
    model: ToxicityModel, class_windows: list[_TextWindows], rng: np.random.Generator
) -> None:
    settings = model.settings
    optimizer = Adam(model.network.weights)
    size = settings.windows_per_label
    num_steps = settings.passes * settings.steps_per_pass
    targets = np.repeat(np.float32([0, 1]), size)
    for step in range(num_steps):
        if step % settings.steps_per_pass == 0:
            top_indices = [
                windows.worst(untrained=step == 0) for windows in class_windows
            ]
        batches = [
            _ClassBatch(w, rng.choice(idx, size))
            for w, idx in zip(class_windows, top_indices)
        ]
        logits, backward = model.network.traced(
            np.concatenate([batch.inputs for batch in batches], axis=2),
            np.concatenate([batch.present for batch in batches], axis=1),
        )
        gradients, d_inputs = backward((sigmoid(logits) - targets) / len(targets))
        decay = 1 - step / num_steps
        optimizer.step(gradients, settings.learning_rate * decay)
        for batch, gradient in zip(batches, np.split(d_inputs, 2, axis=2)):
            batch.descend(gradient * settings.embedding_rate * decay)


class _ClassBatch:
    """The windows of a single class in a training batch."""

    def __init__(self, windows: _TextWindows, indices: np.ndarray) -> None:
        word_ids, self.present = windows.words(indices)
        unique_ids, self._words = np.unique(word_ids, return_inverse=True)
        self._parts = []
        for embedding, lookup in zip(windows.model.embeddings, windows.lookups):
            subset = lookup.take(unique_ids)
            self._parts.append(
                (embedding, subset, embedding.vectors(subset, windows.label))
            )
        word_vectors = np.concatenate(
            [vectors for _, _, vectors in self._parts]
        ).T.copy()
        self.inputs = _build_inputs(word_vectors, self._words, self.present)

    def descend(self, updates: np.ndarray) -> None:
        """Apply gradient descent ``updates``, shaped like the inputs, to the embeddings."""
        by_feature = (updates * self.present[:, None]).transpose(1, 0, 2)
        by_word = np.stack(
            [np.bincount(self._words.ravel(), grad.ravel()) for grad in by_feature]
        )
        for (embedding, lookup, vectors), update in zip(
            self._parts, np.split(by_word, 2)
        ):
            embedding.descend(lookup, vectors, update)


def _sample_training_data(
    documents: DataFrame, labels: DataFrame, settings: TrainingConfig
) -> tuple[DataFrame, dict[int, int]]:
    """Return a bounded sample of ``toxic`` and ``text``, and the distinct text count per label.

    Sampling uses only ids, hashes and sizes, so only the selected texts are shuffled.
    """
    hashed = select_id_and_text(documents).withColumn(
        "pick", F.xxhash64("text", F.lit(settings.seed))
    )
    valid_labels = labels.select("doc_id", F.col("toxic").try_cast("int")).filter(
        "toxic IN (0, 1)"
    )
    sizes = hashed.select("doc_id", "pick", F.octet_length("text").alias("size"))
    labelled = (
        sizes.join(
            valid_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic")), "doc_id"
        )
        .filter(F.col("size").between(1, settings.sample_bytes))
        .groupBy("toxic", "pick", "size")
        .agg(F.min("doc_id").alias("doc_id"))
    )
    labelled = checkpoint(labelled, "labelled")

    selected = []
    for label in (0, 1):
        remaining_bytes = settings.sample_bytes
        candidates = labelled.filter(F.col("toxic") == label)
        for row in (
            candidates.orderBy("pick").limit(settings.sample_documents).collect()
        ):
            if row.size <= remaining_bytes:
                selected.append(row.asDict())
                remaining_bytes -= row.size
    keys = pa.Table.from_pylist(
        selected, pa.schema(dict.fromkeys(labelled.columns, pa.int64()))
    )
    keys = F.broadcast(documents.sparkSession.createDataFrame(keys))
    sample = hashed.join(keys, ["doc_id", "pick"]).select("toxic", "text").distinct()
    return checkpoint(sample, "sample"), dict(
        labelled.groupBy("toxic").count().collect()
    )


def _count_features(sample: DataFrame, max_features: int) -> list[list[np.ndarray]]:
    """Return the keys and their total and toxic document frequencies for each feature kind."""

    def count_batch(batch: pa.RecordBatch) -> Iterator[Columns]:
        words = EncodedWords.of(normalize_texts(batch["text"]))
        is_toxic = batch["toxic"].to_numpy() == 1
        for kind_id, kind in enumerate(FEATURE_KINDS):
            keys, n_texts, n_toxic = compute_document_frequencies(words, is_toxic, kind)
            yield {
                "kind": kind_id,
                "key": keys.view(np.int64),
                "texts": n_texts,
                "toxic": n_toxic,
            }

    counts = (
        map_texts(
            sample, count_batch, "kind int, key long, texts long, toxic long", 2 << 20
        )
        .groupBy("kind", "key")
        .agg(F.sum("texts").alias("texts"), F.sum("toxic").alias("toxic"))
        .filter("texts >= 3")
        .orderBy(F.desc("texts"), "key", "kind")
        .limit(max_features)
        .toArrow()
    )
    by_kind = (
        counts.filter(pc.field("kind") == kind_id)
        for kind_id in range(len(FEATURE_KINDS))
    )
    return [
        [
            table["key"].to_numpy().view(np.uint64),
            table["texts"].to_numpy(),
            table["toxic"].to_numpy(),
        ]
        for table in by_kind
    ]
