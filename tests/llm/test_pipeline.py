import os

from tokenizers import Tokenizer

import corpus_pipeline
from tallyhouse.llm import jobs
from tallyhouse.llm.tables import read_table
from tallyhouse.operators.frames import create_local_dataframe
from tallyhouse.sources.scratch import staged
from tests.llm.corpora import (
    CONFLICTING_COLUMN_NAMES,
    random_text,
    with_conflicting_columns,
)

SCHEMA = "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT"


def collect_stage_results(spark, docs, data_dir: str) -> list[list]:
    results = [docs]
    for _, stage in corpus_pipeline.STAGES:
        assert results[-1].dtypes == docs.dtypes
        results.append(staged(stage(spark, results[-1], data_dir)))
    return [df.collect() for df in results]


def test_each_stage_transforms_previous_stage_output(spark, sample_dir):
    docs = read_table(spark, sample_dir, "documents")
    raw, filtered, deduplicated, pseudonymised, mixed, encoded = collect_stage_results(
        spark, docs, sample_dir
    )
    assert set(deduplicated) < set(filtered) < set(raw) and len(filtered) > 0.8 * len(
        raw
    )
    assert (
        len({row.text for row in deduplicated})
        == len(deduplicated)
        > 0.85 * len(filtered)
    )
    assert sorted(row.doc_id for row in pseudonymised) == sorted(
        row.doc_id for row in deduplicated
    )
    assert any("example.com" in row.text for row in deduplicated) and not any(
        "example.com" in row.text for row in pseudonymised
    )
    assert all(row.n_chars == len(row.text) for row in pseudonymised)
    assert set(mixed) < set(pseudonymised) and len(set(mixed)) < len(mixed)
    reference = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], jobs.VOCABULARY_FILE)
    )
    expected = sorted(
        (row.doc_id, reference.encode(row.text, add_special_tokens=False).ids)
        for row in mixed
    )
    assert sorted((row.doc_id, row.token_ids) for row in encoded) == expected
    assert sorted(corpus_pipeline.run(spark, sample_dir).collect()) == sorted(encoded)


def test_all_stages_handle_edge_case_rows(spark, tmp_path):
    create_local_dataframe(spark, [], "doc_id BIGINT, quality INT").write.parquet(
        str(tmp_path / "labels.parquet")
    )
    # The email address is synthetic.
    rows = [
        (None,) * 5,
        (1, "", None, "a", None),
        *[(2, "Write to a@example.org", "en", None, 3)] * 2,
    ]
    docs = with_conflicting_columns(
        create_local_dataframe(
            spark, [*rows, (3, random_text(1, 100_000), "en", "a", 0)], SCHEMA
        )
    )
    _, filtered, deduplicated, pseudonymised, mixed, encoded = collect_stage_results(
        spark, docs, str(tmp_path)
    )
    assert (len(filtered), len(deduplicated), len(pseudonymised), len(encoded)) == (
        5,
        4,
        4,
        len(mixed),
    )
    assert {tuple(row[5:]) for row in pseudonymised + mixed} == {
        tuple(CONFLICTING_COLUMN_NAMES)
    }


def test_empty_input_produces_empty_output(spark, sample_dir):
    assert (
        collect_stage_results(
            spark, create_local_dataframe(spark, [], SCHEMA), sample_dir
        )
        == [[]] * 6
    )
