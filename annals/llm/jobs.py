"""Jobs that run the corpus operators with production settings on the tables in a data directory."""

from __future__ import annotations

import os
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from annals.llm.conversations import compute_terminal_digests, build_prefix_trie
from annals.llm.embedding_dedup import near_duplicate_vectors
from annals.llm.frames import configure_text_session, stored
from annals.llm.jaccard import near_duplicate_groups
from annals.llm.language import LanguageModel, identify_languages, train_language_model
from annals.llm.line_dedup import drop_common_lines
from annals.llm.mixing import MixConfig, plan_mix
from annals.llm.neighbours import nearest_neighbours
from annals.llm.packing import pack_documents
from annals.llm.secret_scan import BASE_RULES, ScanLedger, scan_secrets
from annals.llm.spelling import group_variants, extract_words
from annals.llm.token_counts import UnigramModel, count_tokens
from annals.llm.url_filter import (
    RULES_SCHEMA,
    judge_urls,
    extract_page_links,
    build_normalization_links,
)
from annals.llm.warc import read_archives, resolve_revisits, write_archives
from annals.session import create_small_df, tidying_up, new_work_folder

SCHEMAS = {
    "conversations": "conv_id bigint, turn bigint, role string, text string",
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
    "pages": "page_id bigint, url string, html string",
}

URL_RULES = (
    ("block", "net", "/"),
    ("allow", "example.net", "/en/"),
    ("block", "example.com", "/de/"),
    ("allow", "org", "/fr/"),
)

MIX_CONFIG = MixConfig(weights=(3, 1, 2), budget=1.5, max_passes=2)


def read_corpus(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table with its declared schema."""
    return (
        configure_text_session(spark)
        .read.schema(SCHEMAS[name])
        .parquet(f"{data_dir}/{name}.parquet")
    )


def get_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return a vocabulary file's path. The directory defaults to the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def _is_held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def train_on_training_split(documents: DataFrame) -> LanguageModel:
    """Train the language identifier on 75% of the documents. The rest are held out to measure accuracy."""
    return train_language_model(
        documents.where(~F.coalesce(_is_held_out(), F.lit(False)))
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, and flag whether it was held out from training."""
    documents = read_corpus(spark, data_dir, "documents")
    predictions = identify_languages(
        documents.select("doc_id", "text"), train_on_training_split(documents)
    )
    return predictions.select(
        "doc_id", _is_held_out().alias("held_out"), "lang_pred", "score"
    )


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by ``URL_RULES``, resolving redirects, canonical links and non-normalized URLs."""
    pages = read_corpus(spark, data_dir, "pages")
    links = extract_page_links(pages).union(build_normalization_links(pages))
    return judge_urls(pages, create_small_df(spark, URL_RULES, RULES_SCHEMA), links)


def common_line_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that appear in ten or more documents, and return a digest of each document's remaining text."""
    cleaned = drop_common_lines(read_corpus(spark, data_dir, "documents"))
    return cleaned.select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256")
    )


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose four-word shingle sets have a Jaccard similarity of at least 0.85."""
    return near_duplicate_groups(
        read_corpus(spark, data_dir, "documents"), width=4, threshold=0.85
    )


def packing_report(documents: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack documents into sequences of 2,048 byte-level BPE tokens, with a checksum of each chunk's token ids."""
    chunks = pack_documents(
        documents, get_tokenizer_path("byte_bpe_50k.json", tokenizer_dir)
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return chunks.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "copy_id",
        "ids",
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the position of each document chunk in the packed sequences."""
    return packing_report(
        read_corpus(spark, data_dir, "documents"), tokenizer_dir
    ).drop("copy_id", "ids")


def document_secrets(
    spark: SparkSession, data_dir: str, ledger_dir: str | None = None
) -> DataFrame:
    """Count and list the secrets in each document. Reusing a ``ledger_dir`` makes later scans incremental."""
    ledger = ScanLedger(spark, ledger_dir or new_work_folder(spark, "blob-ledger"))
    findings = scan_secrets(read_corpus(spark, data_dir, "documents"), ledger)
    base_kinds = [rule.kind for rule in BASE_RULES]

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return findings.select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        format_spans(findings.spans).alias("spans"),
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the ten nearest neighbours of each one whose id is divisible by 100."""
    embeddings = read_corpus(spark, data_dir, "embeddings")
    return nearest_neighbours(embeddings.where("vec_id % 100 = 0"), embeddings)


def document_token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count each document's tokens using a unigram model with a 32,000-piece vocabulary."""
    model = UnigramModel.from_sentencepiece(
        get_tokenizer_path("piece_bpe_32k.model", tokenizer_dir)
    )
    return count_tokens(read_corpus(spark, data_dir, "documents"), model)


def similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group embeddings within each label that have a cosine similarity of at least 0.98."""
    return near_duplicate_vectors(read_corpus(spark, data_dir, "embeddings"))


@tidying_up
def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words ``MIX_CONFIG`` selects from each document, meeting each source's target exactly."""
    return plan_mix(
        read_corpus(spark, data_dir, "documents"),
        replace(MIX_CONFIG, cut_documents=True),
    ).taken()


@tidying_up
def archived_pages(
    spark: SparkSession, data_dir: str, archive_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC files in a new directory, read them back, and return each page's record metadata."""
    output_dir = archive_dir or new_work_folder(spark, "web-archives")
    write_archives(read_corpus(spark, data_dir, "pages"), output_dir)
    headers_expr = "map('page-id', headers['page-id']) AS headers"
    index = read_archives(spark, output_dir).selectExpr(
        "* EXCEPT (url, headers, http_head, payload)", headers_expr
    )
    return resolve_revisits(stored(index, "archive-index")).selectExpr(
        "bigint(headers['page-id']) AS page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "bigint(original_headers['page-id']) AS refers_to",
    )


def document_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each word with at least five letters and three occurrences to its more frequent spelling."""
    return group_variants(extract_words(read_corpus(spark, data_dir, "documents")))


@tidying_up
def trie_report(turns: DataFrame, members: DataFrame | None = None) -> DataFrame:
    """Return each node of the conversation prefix trie, with a digest of the conversations that end there."""
    trie = build_prefix_trie(turns, members)
    nodes = trie.nodes.join(compute_terminal_digests(trie), "node_id", "left")
    return nodes.selectExpr(
        *(
            "conv_id",
            "depth",
            "parent_conv_id",
            "n_convs",
            "n_children",
            "n_leaves",
            "saved_tokens",
        ),
        "coalesce(ends_sha256, sha2('', 256)) AS ends_sha256",
    )


def shared_openings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report shared conversation prefixes and the tokens saved by processing each prefix once."""
    return trie_report(read_corpus(spark, data_dir, "conversations"))
