"""Assign coarse topics and word counts so that an unlabeled corpus can be mixed by topic.

Each text is embedded by feature hashing its content words. The per-language mean is subtracted, since the clusters
would otherwise just reflect language. Spherical k-means then clusters all documents. The vectors are integer-valued,
so their sums, and therefore the topics, do not depend on how the rows are partitioned.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, count, expr, zip_with

from tallyhouse.llm.documents import document_key, seeded_uniform
from tallyhouse.llm.storage import keeps_only_result, store
from tallyhouse.llm.words import NOT_ALPHANUMERIC, rebatch_by_size, split_words
from tallyhouse.operators.joins import join_aggregate

_DIMENSIONS = 64
_VECTOR_LENGTH = 100
_CONTENT_WORD_BYTES = 5


@keeps_only_result
def describe_documents(
    documents: DataFrame, topics: int = 8, passes: int = 4, seed: int = 0
) -> DataFrame:
    """Return `key`, `source`, `lang`, `n_tokens` (word count) and a zero-based `topic` for each input row.

    Null and empty texts have 0 tokens. Rows with the same text and language get the same topic, and ties go to
    the lowest topic id. A null language forms its own group. Other columns are ignored.
    """
    texts = documents.select(
        document_key(documents).alias("key"), "source", "lang", "text"
    )
    passthrough_schema = ", ".join(
        f"{name} {dtype}" for name, dtype in texts.drop("text").dtypes
    )
    vectors = store(
        texts.mapInArrow(
            _embed, f"{passthrough_schema}, n_tokens bigint, vector array<int>"
        )
    )
    vector_sum = expr(
        f"array({', '.join(f'sum(vector[{axis}])' for axis in range(_DIMENSIONS))})"
    ).alias("sums")
    lang_stats = store(
        vectors.groupBy("lang").agg(vector_sum, count("*").alias("size"))
    )
    centered = zip_with(
        "vector",
        "sums",
        lambda value, total: value - F.round(total / col("size")).cast("int"),
    )
    vectors = store(
        join_aggregate(vectors, lang_stats, ["lang"])
        .withColumn("vector", centered)
        .drop("sums", "size")
    )

    initial_centroids = (
        vectors.orderBy(seeded_uniform(seed, "topics", "key"), "vector")
        .limit(topics)
        .select("vector")
    )
    centroids = [row.vector for row in initial_centroids.collect()]
    for _ in range(passes):
        clusters = (
            vectors.withColumn("topic", _nearest_centroid(centroids))
            .groupBy("topic")
            .agg(vector_sum)
        )
        centroids = [row.sums for row in sorted(clusters.collect())]
    return vectors.withColumn("topic", _nearest_centroid(centroids)).drop("vector")


def _embed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_size(batches):
        words = split_words(batch["text"], NOT_ALPHANUMERIC, lower=True)
        hashes = words.hashes().view(np.int64)
        is_content = (
            pc.binary_length(words.vocabulary).to_numpy() >= _CONTENT_WORD_BYTES
        )[words.ids]
        offsets = np.arange(len(batch) + 1) * _DIMENSIONS
        flat_indices = np.repeat(offsets[:-1], words.counts()) + hashes % _DIMENSIONS
        vectors = _normalize_vectors(
            np.bincount(flat_indices, np.sign(hashes) * is_content, offsets[-1])
        )
        with_counts = batch.drop_columns("text").append_column(
            "n_tokens", pa.array(words.counts())
        )
        yield with_counts.append_column(
            "vector", pa.ListArray.from_arrays(offsets, vectors.ravel())
        )


def _normalize_vectors(values: np.ndarray) -> np.ndarray:
    vectors = values.reshape(-1, _DIMENSIONS)
    norms = np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1)
    return np.rint(vectors * _VECTOR_LENGTH / norms).astype(np.int32)


def _nearest_centroid(centroids: list[list[int]]) -> Column:
    normalized_centroids = _normalize_vectors(np.array(centroids, float))

    @arrow_udf("int")
    def assign_cluster(vectors: pa.Array) -> pa.Array:
        similarities = (
            vectors.flatten().to_numpy().reshape(-1, _DIMENSIONS)
            @ normalized_centroids.T
        )
        return pa.array(similarities.argmax(axis=1), pa.int32())

    return assign_cluster("vector")
