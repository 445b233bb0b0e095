import pyarrow.parquet as pq
import pytest

from tests.support import arrow_table

_COLUMNS = {
    "documents": {
        "doc_id": "bigint",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "bigint",
    },
    "labels": {"doc_id": "bigint", "quality": "int"},
    "benchmark": {"item_id": "bigint", "text": "string"},
    "pages": {"page_id": "bigint", "url": "string", "html": "string"},
    "embeddings": {"vec_id": "bigint", "embedding": "array<float>"},
}


@pytest.fixture
def corpus_folder(tmp_path_factory):
    """Write corpus tables from tuples, which may omit trailing columns. Unspecified tables are written empty."""

    def write_corpus(**tables: list[tuple]) -> str:
        folder = tmp_path_factory.mktemp("corpus")
        for name, columns in _COLUMNS.items():
            rows = [dict(zip(columns, row)) for row in tables.get(name, [])]
            pq.write_table(
                arrow_table(rows, columns),
                folder / f"{name}.parquet",
                row_group_size=50,
            )
        return str(folder)

    return write_corpus
