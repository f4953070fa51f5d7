"""Near-duplicate detection with SimHash fingerprints (Charikar, 2002)."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count,
    expr,
    isnull,
    struct,
    xxhash64,
)
from xxhash import xxh64_intdigest

from shelfrank.llm.batches import limit_arrow_batch_size
from shelfrank.llm.columns import named_struct, text_or_empty_string
from shelfrank.llm.components import find_connected_components
from shelfrank.llm.gray_index import CODE_BITS, find_hamming_edges
from shelfrank.operators.skew import skew_aware_join
from shelfrank.storage import checkpoint, materialize

_HASH_BATCH_SIZE = 2**15


@dataclass(frozen=True)
class SimHash:
    """Links texts whose fingerprints are within a Hamming distance of ``max_distance``.

    Words are split on ASCII whitespace, with A to Z lowercased. A fingerprint bit is 1 if it is
    set in over half of the XXH64 hashes of the text's shingles, including duplicates. A text
    shorter than a shingle is treated as one shingle. A null or blank text has fingerprint 0 and
    is linked like any other. ``page_size`` bounds the work per task and does not affect results.
    """

    shingle_words: int = 4
    max_distance: int = 4
    seed: int = 42
    page_size: int = 8192

    def components(self, docs: DataFrame) -> DataFrame:
        """Return (doc_id, fingerprint, component_id) for each row.

        ``component_id`` is the minimum non-null id in the connected component, so it is null only
        if all of the component's ids are null. Duplicate rows are preserved, other columns are
        ignored, and empty input produces empty output.
        """
        labeled = self._with_first(docs, col("doc_id"))
        return labeled.selectExpr(
            "id AS doc_id", "code AS fingerprint", "first AS component_id"
        )

    def deduplicate(self, docs: DataFrame) -> DataFrame:
        """Keep only the row with the minimum ``doc_id`` in each component, with all its columns.

        Null ids sort last, and ties are broken by text hash. If several rows have the same id and
        text, only one is kept.
        """
        row_key = named_struct(
            no_id=isnull("doc_id"),
            doc_id=col("doc_id"),
            text=xxhash64(text_or_empty_string()),
        )
        duplicate_keys = materialize(
            self._with_first(docs, row_key)
            .groupBy("id", expr("id = first AS stays"))
            .count()
            .filter("NOT stays OR count > 1")
            .drop("count")
        )
        keyed = docs.select(struct("*").alias("doc"), row_key.alias("id"))
        flagged = skew_aware_join(keyed, duplicate_keys, ["id"])
        deduplicated = flagged.filter("stays IS NULL")
        if duplicate_keys.frame.filter("stays").count():
            deduplicated = deduplicated.union(
                flagged.filter("stays").dropDuplicates(["id"])
            )
        return deduplicated.select("doc.*")

    def fingerprint(self, text: bytes) -> int:
        """Compute the fingerprint of a UTF-8 text as a signed 64-bit integer."""
        words = text.lower().split()
        shifted_words = (
            islice(words, k, None) for k in range(min(self.shingle_words, len(words)))
        )
        shingles = map(b" ".join, zip(*shifted_words, strict=False))
        hashes = map(xxh64_intdigest, shingles, repeat(self.seed))
        bit_counts = np.zeros(CODE_BITS, np.int64)
        n_hashes = 0
        while len(batch := np.fromiter(islice(hashes, _HASH_BATCH_SIZE), np.uint64)):
            bit_counts += (
                np.unpackbits(batch.view(np.uint8))
                .reshape(-1, CODE_BITS)
                .sum(0, dtype=np.uint16)
            )
            n_hashes += len(batch)
        return int(np.packbits(2 * bit_counts > n_hashes).view(np.int64)[0])

    def _with_first(self, docs: DataFrame, row_id: Column) -> DataFrame:
        """Return (code, id, first) per row, where ``first`` is the minimum id in its component.

        Identical fingerprints are searched and linked only once.
        """

        @arrow_udf("bigint")
        def compute_fingerprints(texts: pa.Array) -> pa.Array:
            return pa.array(
                [self.fingerprint(text.as_py()) for text in texts], pa.int64()
            )

        limit_arrow_batch_size(docs.sparkSession)
        code = compute_fingerprints(text_or_empty_string().cast("binary"))
        doc_codes = checkpoint(docs.select(row_id.alias("id"), code.alias("code")))
        unique_codes = materialize(
            doc_codes.groupBy("code").agg(
                F.min("id").alias("id"), count("*").alias("copies")
            )
        )
        edges = find_hamming_edges(
            unique_codes.frame, unique_codes.n_rows, self.max_distance, self.page_size
        )
        roots = find_connected_components(edges).toDF("code", "root")
        members = checkpoint(
            unique_codes.frame.join(roots.hint("merge"), "code", "left")
            .filter("root IS NOT NULL OR copies > 1")
            .selectExpr("code", "id", "nvl(root, code) AS root")
        )
        min_ids = members.groupBy("root").agg(F.min("id").alias("first"))
        min_id_by_code = skew_aware_join(members, min_ids, ["root"], "inner").select(
            "code", "first"
        )
        return skew_aware_join(doc_codes, min_id_by_code, ["code"]).withColumn(
            "first", coalesce("first", "id")
        )
