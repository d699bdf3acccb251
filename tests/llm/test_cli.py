import pytest
from pyspark.errors import AnalysisException

from tallyhouse.llm.cli import JOBS, main
from tests.llm.corpora import make_documents, random_text

TEXTS = [random_text(1, 40), random_text(2, 40), random_text(1, 40), None]


@pytest.fixture
def corpus(spark, tmp_path) -> str:
    make_documents(spark, TEXTS).write.parquet(str(tmp_path / "documents.parquet"))
    return str(tmp_path)


def test_job_writes_output_and_does_not_overwrite(spark, corpus):
    arguments = ["fingerprints", corpus, f"{corpus}/out"]
    main(arguments, spark)
    with pytest.raises(AnalysisException, match="already exists"):
        main(arguments, spark)
    first, second, duplicate, empty = (
        row.fingerprint for row in sorted(spark.read.parquet(f"{corpus}/out").collect())
    )
    assert first == duplicate != second and len(first) == len(empty) == 128


def test_writes_shards(spark, corpus):
    main(["shards", corpus, f"{corpus}/out", "--count", "2"], spark)
    output_rows = sorted(spark.read.parquet(f"{corpus}/out").collect())
    assert [(row.text, row.shard) for row in output_rows] == list(
        zip(TEXTS, [0, 1, 0, 1])
    )


def test_help_lists_all_jobs(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert set(JOBS) < set(capsys.readouterr().out.split())
