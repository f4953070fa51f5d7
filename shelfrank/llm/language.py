"""Language identification from the TF-IDF weights of hashed character n-grams.

Document frequencies are computed over all labelled texts. The classifier is trained on a bounded
sample of them, and its temperature is calibrated on a held-out split of that sample.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    arrow_udf,
    col,
    isnotnull,
    lit,
    map_from_arrays,
    struct,
    when,
)

from shelfrank.functions.arrow import flatten_values, list_offsets
from shelfrank.functions.draws import uniform
from shelfrank.llm.batches import (
    ROW_BYTES,
    CachedBroadcast,
    to_code_points,
    folding_table,
    iter_ngram_hashes,
    find_run_starts,
    iter_text_slices,
    limit_arrow_batch_size,
)
from shelfrank.llm.columns import valid_utf8_text, named_struct
from shelfrank.llm.ftrl import Ftrl, fit_temperature, log_softmax
from shelfrank.llm.model_files import read_arrays, write_arrays
from shelfrank.operators.windows import top_k_per_group

UNDETERMINED = "und"
MIN_SCORE = 0.5

_FEATURE_BITS = 18
_N_FEATURES = 1 << _FEATURE_BITS
# The row index within a slice and the feature index must fit in one 32-bit sort key.
_SLICE_BYTES = ROW_BYTES << (32 - _FEATURE_BITS - 1)
_CHARS_AT_ONCE = 2**19
_MAX_LANGUAGES = 256
_CALIBRATION_STRIDE = 5


@dataclass(frozen=True)
class CharNgramVectorizer:
    """Counts the n-grams of 1 to ``longest`` characters, ignoring case and punctuation."""

    longest: int
    folding: np.ndarray

    def counts(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return sparse n-gram counts for one slice of texts as (row starts, features, counts)."""
        padding = " " * max(self.longest - 1, 1)
        strings = texts.to_pylist()
        code_points = to_code_points(padding.join(["", *strings, ""]))
        row_keys = np.arange(len(strings), dtype=np.uint32) << _FEATURE_BITS
        char_row_keys = np.repeat(
            row_keys, [len(padding) + len(text) for text in strings]
        )
        keys, counts = self._count_stretch(code_points, char_row_keys, 0)
        for start in range(_CHARS_AT_ONCE, len(char_row_keys), _CHARS_AT_ONCE):
            chunk_keys, chunk_counts = self._count_stretch(
                code_points, char_row_keys, start
            )
            keys, inverse = np.unique(np.r_[keys, chunk_keys], return_inverse=True)
            counts = np.bincount(inverse, np.r_[counts, chunk_counts])
        return np.searchsorted(keys, row_keys), keys & (_N_FEATURES - 1), counts

    def tf_idf(
        self, texts: pa.Array, idf: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return L2-normalised TF-IDF vectors with sublinear TF, laid out as in :meth:`counts`."""
        starts, features, counts = self.counts(texts)
        values = (1 + np.log(counts.astype(np.float32))) * idf.take(features)
        norms = np.sqrt(np.add.reduceat(values**2, starts))
        return (
            starts,
            features,
            values / np.repeat(norms, np.diff(starts, append=len(values))),
        )

    def _count_stretch(
        self, code_points: np.ndarray, char_row_keys: np.ndarray, start: int
    ) -> tuple[np.ndarray, np.ndarray]:
        char_row_keys = char_row_keys[start : start + _CHARS_AT_ONCE]
        folded = self.folding.take(
            code_points[start : start + len(char_row_keys) + self.longest - 1]
        )
        ngram_hashes = iter_ngram_hashes(folded, self.longest)
        keys = np.concatenate(
            [char_row_keys | hashes >> (32 - _FEATURE_BITS) for hashes in ngram_hashes]
        )
        keys.sort()
        run_starts = find_run_starts(keys)
        return keys[run_starts], np.diff(run_starts, append=len(keys))


@dataclass(frozen=True)
class LanguageModel:
    """A linear classifier; ``weights[:, weight_of[feature]]`` holds a feature's weight per language.

    Features whose weights are all zero share one column of zeros, so the model's size depends on
    its sparsity and is bounded by the hash space regardless of corpus size.
    """

    languages: Sequence[str]
    grams: CharNgramVectorizer
    idf: np.ndarray
    weight_of: np.ndarray
    weights: np.ndarray
    temperature: float

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> LanguageModel:
        """Load a model written by :meth:`save`."""
        arrays = read_arrays(spark, path)
        vectorizer = CharNgramVectorizer(
            int(arrays.pop("longest")), arrays.pop("folding")
        )
        languages = arrays.pop("languages").tolist()
        temperature = float(arrays.pop("temperature"))
        return cls(languages, vectorizer, temperature=temperature, **arrays)

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model to a new directory for later inference on unlabelled texts."""
        params = {
            name: values for name, values in vars(self).items() if name != "grams"
        }
        write_arrays(spark, params | vars(self.grams), path)

    def predict(self, docs: DataFrame) -> DataFrame:
        """Add or replace ``lang_pred`` and its calibrated probability ``score``, from ``text``.

        A text that is null or has no letters gets ``und`` and 0, as do all texts if the model has
        no languages. Ties are broken by language name. Each row is predicted independently.
        """
        input_df = docs.drop("lang_pred", "score")
        predictions = input_df.select(
            struct("*").alias("doc"), self._guess(docs.sparkSession)
        )
        return predictions.select("doc.*", "guess.*")

    def keep_identified(
        self,
        docs: DataFrame,
        min_score: float = MIN_SCORE,
        languages: Sequence[str] | None = None,
    ) -> DataFrame:
        """Filter to documents predicted as one of ``languages`` with at least ``min_score``.

        Rows are returned unchanged, and ``languages`` defaults to all of the model's languages.
        A model with no languages cannot classify, so it keeps every text that contains a letter.
        """
        if not self.languages:
            return docs.filter(_has_letter())
        is_allowed = col("guess.lang_pred").isin(list(languages or self.languages))
        predictions = docs.select(
            struct("*").alias("doc"), self._guess(docs.sparkSession)
        )
        return predictions.filter(
            is_allowed & (col("guess.score") >= min_score)
        ).select("doc.*")

    def logits(
        self, starts: np.ndarray, features: np.ndarray, values: np.ndarray
    ) -> np.ndarray:
        """Return calibrated logits by text and language for :meth:`CharNgramVectorizer.tf_idf` output."""
        columns = self.weight_of.take(features)
        sums = [
            np.add.reduceat(lang_weights.take(columns) * values, starts)
            for lang_weights in self.weights
        ]
        return np.column_stack(sums).astype(np.float64) / self.temperature

    def _guess(self, spark: SparkSession) -> Column:
        undetermined = named_struct(lang_pred=lit(UNDETERMINED), score=lit(0.0))
        if not self.languages:
            return undetermined.alias("guess")
        limit_arrow_batch_size(spark)
        broadcast_model = CachedBroadcast(spark, self)

        @arrow_udf("struct<lang_pred: string, score: double>")
        def identify(texts: pa.Array) -> pa.Array:
            model = broadcast_model.value
            vectors = (
                model.grams.tf_idf(text_slice, model.idf)
                for text_slice in _iter_slices(texts)
            )
            log_probs = log_softmax(
                np.concatenate([model.logits(*vector) for vector in vectors])
            )
            labels = pa.array(model.languages).take(log_probs.argmax(axis=1))
            scores = np.exp(log_probs.max(axis=1))
            return pa.StructArray.from_arrays([labels, scores], ["lang_pred", "score"])

        return (
            when(_has_letter(), identify(valid_utf8_text()))
            .otherwise(undetermined)
            .alias("guess")
        )


@dataclass(frozen=True)
class LanguageIdentifier:
    """Fits a :class:`LanguageModel` on at most ``sample_size`` distinct, untruncated texts.

    The sample is stratified with an equal quota for each of up to 256 languages. It is selected
    by a hash of the text, so the model depends neither on ids nor on partitioning.
    """

    sample_size: int = 4_000
    longest_gram: int = 3
    learner: Ftrl = Ftrl()

    def fit(self, docs: DataFrame) -> LanguageModel:
        """Train on ``text`` and ``lang``, ignoring rows that have no label or no letters."""
        limit_arrow_batch_size(docs.sparkSession)
        labelled = docs.filter(isnotnull("lang") & _has_letter())
        labelled = labelled.select("lang", valid_utf8_text().alias("text"))
        lang_counts = _count_distinct_texts(labelled)
        languages = sorted(lang_counts)
        vectorizer = CharNgramVectorizer(self.longest_gram, folding_table())
        idf = _compute_idf(labelled, vectorizer)
        weight_index = np.zeros(_N_FEATURES, np.intp)
        if not languages:
            return LanguageModel(
                languages, vectorizer, idf, weight_index, np.zeros((0, 1)), 1.0
            )

        sample = _vectorize_sample(self._sample(labelled, lang_counts), vectorizer, idf)
        used_features, features = np.unique(
            flatten_values(sample["features"]), return_inverse=True
        )
        offsets = list_offsets(sample["features"])[1:-1]
        labels = map(languages.index, sample["lang"].to_pylist())
        examples = zip(
            np.split(features, offsets),
            np.split(flatten_values(sample["values"]), offsets),
            labels,
        )
        training, held_out = [], []
        for rank, example in zip(sample["rank"].to_pylist(), examples, strict=True):
            (training if rank % _CALIBRATION_STRIDE else held_out).append(example)

        weights = self.learner.fit(training, len(used_features), len(languages))
        logits = np.array(
            [values @ weights[indices] for indices, values, _ in held_out]
        )
        temperature = fit_temperature(
            logits, np.array([label for *_, label in held_out])
        )
        is_nonzero = weights.any(axis=1)
        weight_index[used_features[is_nonzero]] = 1 + np.arange(is_nonzero.sum())
        compact_weights = np.ascontiguousarray(
            np.pad(weights[is_nonzero].T, ((0, 0), (1, 0)))
        )
        return LanguageModel(
            languages, vectorizer, idf, weight_index, compact_weights, temperature
        )

    def _sample(self, labelled: DataFrame, lang_counts: dict[str, int]) -> DataFrame:
        """Select each language's lowest-hash texts. A loose pre-filter avoids shuffling the rest."""
        quota = max(1, self.sample_size // len(lang_counts))
        rates = [(1.5 * quota + 30) / max(count, 1) for count in lang_counts.values()]
        rate = map_from_arrays(lit(list(lang_counts)), lit(rates))[col("lang")]
        sample_key = uniform("language", self.learner.seed, "text")
        return top_k_per_group(
            labelled.filter(sample_key < rate).distinct(),
            ["lang"],
            [sample_key, "text"],
            quota,
        )


def _has_letter() -> Column:
    return valid_utf8_text().rlike(r"\p{L}")


def _iter_slices(texts: pa.Array) -> Iterator[pa.Array]:
    return iter_text_slices(texts, _SLICE_BYTES)


def _count_distinct_texts(labelled: DataFrame) -> dict[str, int]:
    counts_df = labelled.groupBy("lang").agg(approx_count_distinct("text"))
    lang_counts = dict(counts_df.limit(_MAX_LANGUAGES + 1).collect())
    if len(lang_counts) > _MAX_LANGUAGES:
        raise ValueError(f"the labels name more than {_MAX_LANGUAGES} languages")
    return lang_counts


def _compute_idf(labelled: DataFrame, vectorizer: CharNgramVectorizer) -> np.ndarray:
    """Compute smoothed inverse document frequencies. Each task emits at most one count per feature."""
    broadcast_vectorizer = CachedBroadcast(labelled.sparkSession, vectorizer)

    def count_doc_freqs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The extra last entry holds the total number of texts.
        doc_freqs = np.zeros(_N_FEATURES + 1, np.int64)
        for batch in batches:
            doc_freqs[-1] += len(batch)
            for texts in _iter_slices(batch["text"]):
                np.add.at(doc_freqs, broadcast_vectorizer.value.counts(texts)[1], 1)
        features = np.flatnonzero(doc_freqs)
        yield pa.record_batch({"feature": features, "n_texts": doc_freqs[features]})

    partial_counts = labelled.select("text").mapInArrow(
        count_doc_freqs, "feature bigint, n_texts bigint"
    )
    totals = (
        partial_counts.groupBy("feature")
        .agg(F.sum("n_texts").alias("n_texts"))
        .toArrow()
    )
    counts = np.zeros(_N_FEATURES + 1)
    counts[totals["feature"].to_numpy()] = totals["n_texts"].to_numpy()
    return (1 + np.log((1 + counts[-1]) / (1 + counts[:-1]))).astype(np.float32)


def _vectorize_sample(
    sample: DataFrame, vectorizer: CharNgramVectorizer, idf: np.ndarray
) -> pa.Table:
    """Collect the sample as (lang, rank, features, values) rows in a deterministic order."""
    broadcast = CachedBroadcast(sample.sparkSession, (vectorizer, idf))

    def vectorize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        local_vectorizer, local_idf = broadcast.value
        for batch in batches:
            remaining = batch.drop_columns("text")
            for texts in _iter_slices(batch["text"]):
                starts, features, values = local_vectorizer.tf_idf(texts, local_idf)
                offsets = np.r_[starts, len(values)].astype(np.int32)
                rows = remaining[: len(texts)]
                remaining = remaining[len(texts) :]
                for name, flat_values in (
                    ("features", features.astype(np.int32)),
                    ("values", values),
                ):
                    rows = rows.append_column(
                        name, pa.ListArray.from_arrays(offsets, flat_values)
                    )
                yield rows

    schema = "lang string, rank int, features array<int>, values array<float>"
    vectors = sample.select("lang", "rank", "text").mapInArrow(vectorize, schema)
    return vectors.toArrow().sort_by([("rank", "ascending"), ("lang", "ascending")])
