from collections import Counter
from pathlib import Path

import duckdb
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from annals.llm import jobs
from annals.session import materialize
from tests.brute_force.basics import group_by
from tests.helpers import assert_same_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text, read_table_rows


def test_each_stage_transforms_previous_stage_output(spark, data_root):
    sample = read_table_rows(
        f"{data_root}/sf0.001",
        "documents",
        "doc_id",
        "text",
        "lang",
        "source",
        "n_chars",
    )
    long_docs = [
        row for row in sample if row[4] > 3000 and len(set(row[1].split())) > 300
    ]
    # Add a synthetic footer, an exact duplicate and a near-duplicate.
    footer = "\nAll rights of this made-up page are reserved."
    rows = [
        (n, text + footer if n % 5 == 0 else text, *rest) for n, text, *rest in sample
    ]
    rows += [
        (9001, long_docs[0][1], *long_docs[0][2:]),
        (9002, long_docs[1][1] + "\nthe end", *long_docs[1][2:]),
        rows[0],
    ]
    rows += [
        (9100 + n, text, None, None, None) for n, text in enumerate(EDGE_CASE_TEXTS)
    ] + [(None, *long_docs[2][1:])]

    df = documents(spark, rows, ["score", "n_dropped"], jobs.SCHEMAS["documents"])
    outputs = []
    for name, stage in corpus_pipeline.STAGES:
        df = materialize(stage(spark, df, "unused"), name)
        outputs.append(df.collect())
    language_filtered, cleaned, deduplicated, mixed, segments = outputs
    id_counts = [Counter(row.doc_id for row in output) for output in outputs]

    assert all(
        list(output[0].asDict()) == ["doc_id", "text", "lang", "source", "n_chars"]
        for output in outputs[:-1]
    )
    assert not id_counts[0].keys() & {9100, 9101, 9102, 9103, 9105}
    assert {n for n, text, *_ in sample if len(text) > 100} <= id_counts[0].keys()
    assert id_counts[1] == id_counts[0] and any(
        footer in row.text for row in language_filtered
    )
    assert all(footer not in row.text for row in cleaned)
    assert all(
        row.n_chars == len(row.text)
        for row in cleaned
        if row.doc_id in range(0, 200, 5)
    )
    assert not id_counts[2].keys() & {9001, 9002} and len(deduplicated) > 0.8 * len(
        sample
    )
    assert set(mixed) <= set(deduplicated) and len(mixed) > len(deduplicated)
    assert (
        Counter(segment.doc_id for segment in segments if segment.start == 0)
        == id_counts[3]
    )


def test_retains_unlabelled_and_heavily_duplicated_texts(spark, tmp_path):
    texts = [f"{generate_text(n, 60)}\n{generate_text(-n, 60)}" for n in range(1, 21)]
    raw_texts = [*texts, *[texts[0]] * 10, *[texts[1]] * 1000, "1234", None]
    rows = [(n, text, None, None, None) for n, text in enumerate(raw_texts)]
    documents(spark, rows, schema=jobs.SCHEMAS["documents"]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_paths = set(checkpoint_dir.iterdir())
    segments = corpus_pipeline.run(spark, str(tmp_path)).collect()

    tokenizer = Tokenizer.from_file(jobs.get_tokenizer_path("byte_bpe_50k.json"))
    expected_token_counts = {
        (n, len(tokenizer.encode(text)) + 1) for n, text in enumerate(texts)
    }
    assert {
        (segment.doc_id, segment.doc_tokens) for segment in segments
    } == expected_token_counts
    assert len(
        {(segment.doc_id, segment.copy_id, segment.start) for segment in segments}
    ) == len(segments)
    for group in group_by(
        segments, lambda segment: (segment.doc_id, segment.copy_id)
    ).values():
        assert sum(segment.length for segment in group) == group[0].doc_tokens
    assert (
        sum(segment.start == 0 for segment in segments) > len(texts)
        and len(set(checkpoint_dir.iterdir()) - existing_paths) == 1
    )


def test_empty_corpus_produces_empty_output(spark, tmp_path):
    documents(spark, [], schema=jobs.SCHEMAS["documents"]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()


@pytest.mark.parametrize("job", [jobs.common_line_removal, jobs.nearest_embeddings])
def test_job_matches_reference_sql(spark, corpus_dir, job):
    with duckdb.connect() as connection:
        for table in jobs.SCHEMAS:
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{corpus_dir}/{table}.parquet'"
            )
        expected = connection.sql(
            (Path(jobs.__file__).parent / "sql" / f"{job.__name__}.sql").read_text()
        )
        result_df = job(spark, corpus_dir)
        assert result_df.columns == expected.columns
        assert_same_rows(result_df, expected.fetchall())
