import hashlib

import pytest

import corpus_pipeline
from tests.llm.corpus import EDGE_CASE_ROWS, random_text
from tests.support import assert_same_rows, collect_rows
from trendspark.llm import queries
from trendspark.llm.runtime import create_file, store
from trendspark.problems import DataValidationError


def test_pipeline_drops_bad_documents_redacts_secrets_and_keeps_clean_documents(
    spark, corpus_folder
):
    # The low-quality documents are synthetic and the token is fake.
    clean = [(n, random_text(n, 300)) for n in range(40)]
    low_quality = [(n, random_text(n, 300).replace(" ", "### ")) for n in range(40, 70)]
    duplicates = [
        (70, random_text(1, 300)),
        (71, random_text(2, 300).replace(" ", "  ", 1)),
    ]
    contaminated = (72, f"{random_text(72, 290)} {random_text(500, 10)}")
    with_secret = (73, f"{random_text(73, 300)} token: k8Hq2zLw")
    folder = corpus_folder(
        documents=[*clean, *low_quality, *duplicates, contaminated, with_secret],
        labels=[(n, int(n < 40)) for n in range(10, 60)],
        benchmark=[(1, random_text(500, 30))],
    )
    expected_docs = [*clean, (73, f"{random_text(73, 300)} token: <SECRET>")]
    expected = [
        (doc_id, hashlib.sha256(text.encode()).hexdigest())
        for doc_id, text in expected_docs
    ]
    assert_same_rows(
        corpus_pipeline.run(spark, folder)["doc_id", "decoded_sha256"], expected
    )


def test_interrupted_run_resumes_from_failed_stage(
    spark, corpus_folder, root, monkeypatch, capsys
):
    stage_calls = []

    def keep_even_ids(spark, docs, sf_dir):
        stage_calls.append("halve")
        return docs.filter("doc_id % 2 = 0")

    def fail_once(spark, docs, sf_dir):
        stage_calls.append("fail_once")
        return docs.filter(
            "assert_true(doc_id < 8) is null" if len(stage_calls) == 2 else "doc_id > 0"
        )

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("halve", keep_even_ids), ("fail_once", fail_once)]
    )
    arguments = [
        "--tables",
        corpus_folder(documents=[(n, "text") for n in range(10)]),
        "--output",
        root.uri,
    ]
    with pytest.raises(Exception, match="is not true"):
        corpus_pipeline.main(arguments, spark)
    assert [table.name for table in root.children()] == ["1_halve.parquet"]
    corpus_pipeline.main(arguments, spark)
    assert stage_calls == ["halve", "fail_once", "fail_once"]
    assert capsys.readouterr().out.splitlines() == [
        "1_halve.parquet 5",
        "2_fail_once.parquet 4",
    ]
    with pytest.raises(DataValidationError, match="choose a new folder"):
        corpus_pipeline.run(
            spark, corpus_folder(documents=[(0, "other input")]), root.uri
        )


def test_stages_handle_edge_case_rows_and_preserve_schema(spark, corpus_folder):
    # The password is fake.
    folder = corpus_folder(
        documents=[*EDGE_CASE_ROWS, (1, "é passwd=k8Hq2zLwPP", "en", None, 19)],
        benchmark=[(None, None)],
    )
    docs = queries.read_table(spark, folder, "documents").selectExpr(
        "*", "0 as Key", "0 as score", "0 as secrets"
    )
    for _, stage in corpus_pipeline.STAGES[:-1]:
        result = store(stage(spark, docs, folder))
        assert result.dtypes == docs.dtypes
        assert result.count() == docs.count() - (
            3 if stage is corpus_pipeline.drop_near_duplicates else 0
        )
    assert collect_rows(
        result.filter("doc_id in (1, 901)").orderBy("doc_id"), "text", "n_chars"
    ) == [
        ("é passwd=<SECRET>", 17),
        (None, None),
    ]
    assert corpus_pipeline.tokenize(spark, docs, folder).count() == docs.count()


@pytest.mark.parametrize(
    "query",
    [
        queries.secrets_per_document,
        queries.quality_scores,
        queries.repeated_passages,
        queries.token_file_contents,
        queries.archived_pages,
        queries.near_duplicates,
        queries.benchmark_overlap,
        corpus_pipeline.run,
    ],
)
def test_empty_input_returns_no_rows(spark, corpus_folder, query):
    assert collect_rows(query(spark, corpus_folder())) == []


def test_create_file_is_atomic_and_idempotent(tmp_path):
    with pytest.raises(ConnectionError), create_file(f"{tmp_path}/shard") as file:
        file.write(b"half")
        raise ConnectionError
    assert list(tmp_path.iterdir()) == []
    for _ in range(2):
        with create_file(f"file:{tmp_path}/shard") as file:
            file.write(b"whole")
    assert [path.read_bytes() for path in tmp_path.iterdir()] == [b"whole"]
