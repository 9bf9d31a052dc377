"""Near-duplicate detection using fast similarity sketching, LSH banding and exact verification."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartlake.llm import sketches
from chartlake.llm.documents import join_results, semi_join, deduplicate_by_key
from chartlake.llm.linking import cluster_similar_sets
from chartlake.llm.tasks import Batches, iter_chunks, text_job
from chartlake.workspace import materialize_to_parquet


def group_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    max_miss: float = 1e-6,
    max_coordinates: int = 192,
) -> DataFrame:
    """Assign each document to a cluster of near duplicates.

    Each document is represented by its set of shingles of ``shingle_words`` words, split on ASCII
    whitespace with ASCII letters lowercased. A shorter text forms a single shingle. Documents are
    linked if the Jaccard similarity of their sets is at least ``threshold``. There are no false
    positives, and the false negative probability per link is at most ``max_miss``.

    - ``n_shingles``: the number of distinct shingles.
    - ``component_id``: the smallest ``doc_id`` in the document's connected component.
    - ``kept``: whether ``component_id`` is the document's own id.

    A text that is null or has no words gets an empty set and no links. So does a row with a null
    id, which is kept and has a null ``component_id``.
    """
    banding = sketches.tune_bands(threshold, max_miss, max_coordinates)
    docs = deduplicate_by_key(docs)
    doc_id = F.col("doc_id").cast("long")
    texts = docs.select(doc_id.alias("id"), "text").where("id IS NOT NULL")

    def sketch_documents(batches: Batches) -> Batches:
        sketch_fn = sketches.fast_similarity_sketches
        for chunk in iter_chunks(batches):
            yield sketches.sketch_batch(chunk, shingle_words, sketch_fn, banding)

    def get_shingles(ids: DataFrame) -> DataFrame:
        return sketches.shingle_texts(semi_join(texts, ids), shingle_words)

    with text_job(docs.sparkSession) as store:
        sketch_df = store(
            texts.mapInArrow(sketch_documents, f"id long, {sketches.SKETCH_SCHEMA}")
        )
        components = cluster_similar_sets(sketch_df, get_shingles, threshold, store)
        components = materialize_to_parquet(components.toDF("id", "component_id"))
        sizes = materialize_to_parquet(sketch_df.selectExpr("id", "size AS n_shingles"))

    # Aggregating lets Spark eliminate the join when its columns are unused, as when only filtering.
    sizes = sizes.groupBy("id").agg(F.max("n_shingles").alias("n_shingles"))
    return join_results(
        join_results(docs, sizes, doc_id), components, doc_id
    ).withColumns(
        {
            "n_shingles": F.coalesce("n_shingles", F.lit(0)),
            "component_id": F.coalesce("component_id", doc_id),
            "kept": F.col("component_id").isNull(),
        }
    )
