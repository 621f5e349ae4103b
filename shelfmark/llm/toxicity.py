"""Toxicity scoring with a recurrent network, trained on a bounded sample and applied to every window of each text."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, expr, make_valid_utf8

from shelfmark.llm.batches import with_kernel_columns
from shelfmark.llm.frames import join_lookup
from shelfmark.llm.toxicity_model import ToxicityModel
from shelfmark.plans.checkpoints import checkpoint
from shelfmark.plans.literals import small_table

THRESHOLD = 0.5

_SLICE_BYTES = 2 * 1024 * 1024


def train_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    max_documents: int = 4000,
    max_bytes: int = 20_000_000,
    steps: int = 300,
) -> ToxicityModel:
    """Train a classifier on the documents labelled 0 or 1 in ``labels`` (``doc_id``, ``toxic``).

    Text is the only feature, and the model does not depend on row order. Null ids, labels and texts
    are ignored. Texts are deduplicated, and conflicting labels for an id or a text resolve to toxic.
    Unless both classes are present, the model scores every text with the smoothed toxic class prior.

    Args:
        max_documents, max_bytes: Limits on the training sample, which is selected by text hash. Each
            class gets half of each limit, and texts are never truncated.
        steps: The number of gradient steps.
    """
    labels_df = (
        labels.where("toxic IS NOT NULL")
        .groupBy("doc_id")
        .agg(expr("int(max(boolean(toxic))) AS toxic"))
    )
    texts_df = documents.where("text IS NOT NULL").selectExpr(
        "doc_id", "text", "xxhash64(text) AS text_hash"
    )
    candidates_df = checkpoint(
        join_lookup(
            texts_df.selectExpr("doc_id", "text_hash", "octet_length(text) AS size"),
            labels_df,
            "doc_id",
        )
        .groupBy("text_hash")
        .agg(expr("max(size) AS size"), expr("max(toxic) AS toxic"))
    )
    n_toxic, n_labelled = candidates_df.selectExpr(
        "count_if(toxic = 1)", "count(*)"
    ).first()
    sampled_rows = [
        (text_hash, label)
        for label in (0, 1)
        for text_hash in _sample_within_budget(
            candidates_df.where(f"toxic = {label}"), max_documents // 2, max_bytes // 2
        )
    ]
    sample = (
        texts_df.join(
            broadcast(
                small_table(
                    documents.sparkSession, sampled_rows, "text_hash long, toxic long"
                )
            ),
            "text_hash",
        )
        .selectExpr("text_hash", "make_valid_utf8(text) AS text", "toxic")
        .distinct()
        .toArrow()
        .sort_by("text_hash")
    )
    prior = (n_toxic + 0.1) / (n_labelled + 1)
    return ToxicityModel.fit(
        sample["text"].combine_chunks(), np.asarray(sample["toxic"]), prior, steps
    )


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score`` (0 to 1) and ``predicted`` (1 if the score is at least 0.5), without a shuffle.

    The score is the maximum over all overlapping windows, so a short toxic passage counts anywhere
    in a long text. Null text, or text with no letters or digits, scores 0. Rows are scored independently,
    so ids may be null or duplicated, and empty input produces empty output.
    """
    broadcast_params = documents.sparkSession.sparkContext.broadcast(vars(model))

    def score_batch(texts: pa.Array) -> list[np.ndarray]:
        return [ToxicityModel(**broadcast_params.value).score(texts)]

    scored_df = with_kernel_columns(
        documents, [make_valid_utf8("text")], score_batch, "score double", _SLICE_BYTES
    )
    return scored_df.withColumn("predicted", (col("score") >= THRESHOLD).cast("int"))


def _sample_within_budget(
    candidates_df: DataFrame, max_texts: int, byte_budget: int
) -> list[int]:
    """Return those of the lowest ``max_texts`` hashes whose texts, taken greedily in order, fit in ``byte_budget``."""
    sampled_hashes = []
    for row in candidates_df.orderBy("text_hash").take(max_texts):
        if row.size <= byte_budget:
            sampled_hashes.append(row.text_hash)
            byte_budget -= row.size
    return sampled_hashes
