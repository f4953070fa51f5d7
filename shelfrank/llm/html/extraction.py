"""Main-text extraction using gradient-boosted trees over DOM nodes and tree-structured decoding.

The model scores whether a node contains any article text. Decoding then selects the
highest-scoring set of nodes that includes the parent of each member, so no block is kept inside
a dropped element, and high-scoring children can outweigh a low-scoring parent.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, fields
from itertools import compress
from random import Random

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    arrow_udf,
    col,
    length,
    lit,
    pmod,
)

from shelfrank.functions.arrow import from_matrix
from shelfrank.functions.draws import DEFAULT_SEED, uniform
from shelfrank.llm.batches import iter_text_slices, limit_arrow_batch_size
from shelfrank.llm.columns import valid_utf8_text
from shelfrank.llm.html.dom import DomForest
from shelfrank.llm.html.features import extract_node_features
from shelfrank.llm.html.layouts import (
    ARTICLE_MARKER,
    SyntheticLayout,
    split_into_paragraphs,
)
from shelfrank.llm.model_files import read_arrays, write_arrays
from shelfrank.storage import checkpoint, new_scratch_path

_PARSE_BATCH_BYTES = 2**20
# Fixed, because the trees' candidate splits depend on the partitioning.
_TRAINING_PARTITIONS = 4


@dataclass(frozen=True)
class RegressionTree:
    """A regression tree stored as per-node arrays. Both children of a leaf are the leaf itself."""

    feature: np.ndarray
    threshold: np.ndarray
    children: np.ndarray
    value: np.ndarray
    depth: int

    def predict(self, features: np.ndarray) -> np.ndarray:
        """Return the leaf value for each row of ``features``."""
        rows = np.arange(len(features))
        nodes = np.zeros(len(features), np.intp)
        for _ in range(self.depth):
            goes_right = features[rows, self.feature[nodes]] > self.threshold[nodes]
            nodes = self.children[2 * nodes + goes_right]
        return self.value[nodes]


def select_content_nodes(parents: np.ndarray, scores: np.ndarray) -> list[bool]:
    """Return a mask of the highest-scoring set of nodes that includes each member's parent.

    Parents must precede their children, and a root is its own parent. Ties keep the node.
    """
    parent_ids = parents.tolist()
    gains = scores.tolist()
    for node in reversed(range(len(gains))):
        if gains[node] > 0 and parent_ids[node] != node:
            gains[parent_ids[node]] += gains[node]
    keep_mask = [gain >= 0 for gain in gains]
    for node, parent in enumerate(parent_ids):
        keep_mask[node] &= keep_mask[parent]
    return keep_mask


@dataclass(frozen=True)
class ExtractionModel:
    """A tree ensemble whose summed predictions score each node. An empty ensemble keeps all text."""

    trees: tuple[RegressionTree, ...]

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> ExtractionModel:
        """Load a model written by :meth:`save`."""
        arrays, trees = read_arrays(spark, path), []
        for tree_id in range(len(arrays) // len(fields(RegressionTree))):
            *node_arrays, depth = (
                arrays[f"{tree_id}.{field.name}"] for field in fields(RegressionTree)
            )
            trees.append(RegressionTree(*node_arrays, int(depth)))
        return cls(tuple(trees))

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model to a new directory, so that later crawls are extracted consistently."""
        arrays = {
            f"{tree_id}.{name}": values
            for tree_id, tree in enumerate(self.trees)
            for name, values in vars(tree).items()
        }
        write_arrays(spark, arrays, path)

    def extract(self, pages: DataFrame) -> DataFrame:
        """Add or replace ``text``, the main text of the full ``html``, and its length ``n_chars``.

        Character references are decoded, whitespace within a block is collapsed, and blocks are
        joined by newlines in document order. ``<br>`` ends a block. Null, empty and textless pages
        yield an empty string. Rows are processed independently and other columns are preserved.
        """

        @arrow_udf("string")
        def extract_main_text(html: pa.Array) -> pa.Array:
            slices = iter_text_slices(html, _PARSE_BATCH_BYTES)
            texts = [
                text
                for html_slice in slices
                for text in self.main_texts(html_slice.to_pylist())
            ]
            return pa.array(texts, pa.string())

        limit_arrow_batch_size(pages.sparkSession)
        extracted = pages.withColumn("text", extract_main_text(valid_utf8_text("html")))
        return extracted.withColumn("n_chars", length("text").cast("bigint"))

    def main_texts(self, pages: list[str]) -> list[str]:
        """Extract the main text of each page in a small batch."""
        forest = DomForest(pages)
        features = extract_node_features(forest)
        scores = sum(
            (tree.predict(features) for tree in self.trees), np.zeros(len(forest))
        )
        keep_mask = select_content_nodes(
            forest.parent, scores * (forest.below(forest.chars) > 0)
        )
        return [
            "\n".join(
                filter(None, compress(forest.texts[root:end], keep_mask[root:end]))
            )
            for root, end in zip(forest.roots, forest.end[forest.roots], strict=True)
        ]


@dataclass(frozen=True)
class MainTextExtractor:
    """Trains on about ``n_layouts`` synthetic pages generated from at most ``sample_size`` real ones."""

    sample_size: int = 250
    n_layouts: int = 3_000
    n_trees: int = 20
    max_depth: int = 8
    learning_rate: float = 0.3
    seed: int = DEFAULT_SEED

    def fit(self, pages: DataFrame) -> ExtractionModel:
        """Fit a model using only the ``html`` column; see ``layouts`` for how labels are generated."""
        sample = self._sample(pages)
        n_sampled = sample.count()
        if not n_sampled:
            return ExtractionModel(())
        layouts_per_page = math.ceil(self.n_layouts / n_sampled)

        def generate_labelled_nodes(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for page in (row for batch in batches for row in batch.to_pylist()):
                paragraphs = split_into_paragraphs(DomForest([page["html"]]).texts)
                rng = Random(page["draw"])
                for _ in range(layouts_per_page):
                    yield _build_training_examples(
                        DomForest([SyntheticLayout(paragraphs, rng).page()])
                    )

        nodes = sample.mapInArrow(
            generate_labelled_nodes, "label double, features array<float>"
        )
        return self.fit_nodes(checkpoint(nodes))

    def fit_nodes(self, nodes: DataFrame) -> ExtractionModel:
        """Fit on ``extract_node_features`` rows whose ``label`` is 1 for nodes with article text."""
        classifier = GBTClassifier(
            maxIter=self.n_trees,
            maxDepth=self.max_depth,
            stepSize=self.learning_rate,
            minInstancesPerNode=10,
            seed=self.seed,
        )
        gbt_model = classifier.fit(
            nodes.withColumn("features", array_to_vector(col("features")))
        )
        return ExtractionModel(_export_trees(nodes.sparkSession, gbt_model))

    def _sample(self, pages: DataFrame) -> DataFrame:
        """Sample the distinct pages with the lowest ``draw``, pre-filtering to avoid a full shuffle."""
        html = pages.select(valid_utf8_text("html").alias("html")).filter("html != ''")
        [(n_distinct,)] = html.select(approx_count_distinct("html")).collect()
        fraction = (1.5 * self.sample_size + 30) / max(n_distinct, 1)
        with_draw = html.withColumn("draw", uniform("layouts", self.seed, "html"))
        candidates = with_draw.filter(col("draw") < fraction).distinct()
        sample = candidates.orderBy("draw").limit(self.sample_size)
        partition_id = pmod(F.hash("draw"), lit(_TRAINING_PARTITIONS))
        partitioned = sample.repartitionById(_TRAINING_PARTITIONS, partition_id)
        return checkpoint(partitioned.sortWithinPartitions("draw"))


def _build_training_examples(forest: DomForest) -> pa.RecordBatch:
    is_article = np.array([text.startswith(ARTICLE_MARKER) for text in forest.texts])
    has_text = forest.below(forest.chars) > 0
    labels = (forest.below(is_article) > 0).astype(np.float64)
    features = from_matrix(extract_node_features(forest)[has_text])
    return pa.record_batch({"label": labels[has_text], "features": features})


def _export_trees(
    spark: SparkSession, gbt_model: GBTClassificationModel
) -> tuple[RegressionTree, ...]:
    """Read the trees from MLlib's saved format, so that one UDF can both parse and score pages."""
    path = new_scratch_path(spark, "node-trees")
    gbt_model.save(path)
    tree_nodes = spark.read.parquet(f"{path}/data").selectExpr(
        "treeID",
        "nodeData.id",
        "greatest(nodeData.split.featureIndex, 0)",
        "nvl(get(nodeData.split.leftCategoriesOrThreshold, 0), 0)",
        "if(nodeData.leftChild < 0, nodeData.id, nodeData.leftChild)",
        "if(nodeData.rightChild < 0, nodeData.id, nodeData.rightChild)",
        "nodeData.prediction",
    )
    node_table = np.array(sorted(tree_nodes.collect()))
    trees = []
    for tree_id, weight in enumerate(gbt_model.treeWeights):
        _, _, feature, threshold, left, right, value = node_table[
            node_table[:, 0] == tree_id
        ].T
        children = np.column_stack([left, right]).astype(np.intp).ravel()
        feature = feature.astype(np.intp)
        depth = gbt_model.getMaxDepth()
        trees.append(
            RegressionTree(feature, threshold.copy(), children, weight * value, depth)
        )
    return tuple(trees)
