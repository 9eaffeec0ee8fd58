"""Pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the table directory. All but the last return
the columns of ``documents``. Every stage reads texts without truncation, drops any extra columns, and returns no
rows for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from annals.llm.frames import configure_text_session, stored
from annals.llm.jaccard import drop_near_duplicates
from annals.llm.jobs import (
    MIX_CONFIG,
    train_on_training_split,
    packing_report,
    read_corpus,
)
from annals.llm.language import LanguageModel, filter_by_language
from annals.llm.line_dedup import drop_common_lines
from annals.llm.mixing import plan_mix
from annals.session import tidying_up, working_scope

_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def _prepare_documents(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Apply the library's session settings and select only the ``documents`` columns."""
    configure_text_session(spark)
    return docs.select(_COLUMNS)


def filter_languages(
    spark: SparkSession,
    docs: DataFrame,
    sf_dir: str,
    model: LanguageModel | None = None,
) -> DataFrame:
    """Drop documents whose text is null, has no letters, or matches none of the ``model``'s languages.

    By default the model is trained on the corpus's own labels. If there is nothing to train on, as with a raw crawl,
    every text containing a letter is kept. A match requires a cosine similarity of 0.1, which very short texts may not
    reach. Texts that tie between languages are kept, and duplicate rows are kept or dropped together.
    """
    docs = _prepare_documents(spark, docs)
    return filter_by_language(docs, model or train_on_training_split(docs))


def remove_common_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that appear in ten or more distinct texts. Every row is kept, with ``n_chars`` updated.

    Identical texts and duplicate rows count once, so a heavily duplicated document is left intact for the next stage
    to deduplicate. Null texts and texts consisting only of common lines become empty strings.
    """
    cleaned_df = drop_common_lines(_prepare_documents(spark, docs), copies_count=False)
    n_chars = F.when(cleaned_df.n_dropped > 0, F.length("text")).otherwise(
        cleaned_df.n_chars
    )
    return cleaned_df.withColumn("n_chars", n_chars).select(_COLUMNS)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each cluster of near-duplicates.

    Documents are linked when the Jaccard similarity of their five-word shingles is at least 0.8. Rows that tie on the
    lowest id are all kept, as are rows with a null id and rows whose text is null or has no words.
    """
    return drop_near_duplicates(_prepare_documents(spark, docs))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each whole document zero, one or two times so that the sources match their target weights.

    Texts that are null or have no words are never sampled, and a null source is treated as its own source. Duplicate
    rows are sampled together. Ties in scheduled finish time are broken by source, in ascending order.
    """
    docs = _prepare_documents(spark, docs)
    return plan_mix(docs, MIX_CONFIG).apply(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack every row into 2,048-token sequences and return the chunks with their ids and positions.

    Duplicate rows are packed separately, so a chunk's key is ``doc_id``, ``copy_id`` and ``start``. A null or empty
    text yields only the end-of-document token, and a long text is split. The key breaks ties between equal-length chunks.
    """
    return packing_report(_prepare_documents(spark, docs))


STAGES = [
    ("language_id", filter_languages),
    ("line_dedup", remove_common_lines),
    ("jaccard_near_dedup", remove_near_duplicates),
    ("source_mixing", mix_sources),
    ("packing", pack_sequences),
]


@tidying_up
def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each stage's output as Parquet.

    A stage's working tables are deleted when it ends, and intermediate stage outputs when the run ends.
    """
    docs = read_corpus(spark, sf_dir, "documents")
    for name, stage in STAGES:
        with working_scope(spark) as retain:
            docs = retain(stored(stage(spark, docs, sf_dir), name))
    return docs
