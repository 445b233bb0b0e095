"""Corpus preprocessing pipeline: filter, deduplicate, decontaminate, redact and tokenize raw documents.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of corpus tables, and processes the full
output of the previous stage. All stages but the last preserve the input schema. Null text is treated as empty and stays
null, and empty input produces empty output. Texts are never truncated, so a document's words must fit in a task's
memory. Extra columns may have any name. Only the second stage removes duplicates; the other stages keep, drop or redact
rows with identical text in the same way.
"""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendspark.llm import decontamination, quality, queries, secret_scan, simhash
from trendspark.llm.documents import temp_column_name
from trendspark.llm.runtime import write_table
from trendspark.problems import DataValidationError
from trendspark.session import build_session
from trendspark.sources.locations import Location, resolve_output_folder, scratch_folder
from trendspark.sources.sinks import publishing, read_output


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out low-quality documents using a classifier trained on the labelled documents in ``sf_dir``."""
    return quality.filter_by_quality(docs, queries.train_quality_model(spark, sf_dir))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the smallest id in each group."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a 10-word n-gram with a benchmark item, or contain a shorter item in full."""
    return decontamination.drop_contaminated(
        docs, queries.read_table(spark, sf_dir, "benchmark"), window_words=10
    )


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each secret with a placeholder and recompute ``n_chars`` for modified texts. No rows are dropped."""
    hash_col = temp_column_name(docs, "hash_before")
    redacted = secret_scan.redact_secrets(
        docs.withColumn(hash_col, F.xxhash64("text")), **queries.get_ownership_columns()
    )
    n_chars = F.when(F.xxhash64("text") == F.col(hash_col), F.col("n_chars")).otherwise(
        F.length("text")
    )
    return redacted.withColumn("n_chars", n_chars).drop(hash_col)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token ids, with digests of the ids and of the decoded bytes."""
    return queries.tokenize_documents(docs)


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_contaminated),
    ("secret_scan", redact_secrets),
    ("byte_level_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run the stages on ``documents`` in order, materializing each result, and return the final table.

    With ``output``, each stage's table is published atomically to that directory and retained. An interrupted run
    resumes from the first missing table, and reusing a directory created from different input raises an error.
    Without ``output``, tables are written to shared storage and only the final one is retained.
    """
    docs = queries.read_table(spark, sf_dir, "documents")
    output_dir = resolve_output_folder(spark, output, "corpus")
    if output:
        _check_input_fingerprint(output_dir, sf_dir)
    with scratch_folder(spark) as scratch_dir:
        for stage_num, (name, stage) in enumerate(STAGES, 1):
            table = (
                output_dir if output or stage_num == len(STAGES) else scratch_dir
            ) / f"{stage_num}_{name}.parquet"
            if not table.exists():
                with publishing(table) as staging_dir:
                    write_table(stage(spark, docs, sf_dir), staging_dir)
            docs = read_output(table)
    return docs


def _check_input_fingerprint(output: Location, sf_dir: str) -> None:
    """Record the input fingerprint (file paths, sizes, mtimes) in a new output directory, or validate it on resume."""
    tables = [
        Location(output.spark, sf_dir) / f"{name}.parquet"
        for name in ("documents", "labels", "benchmark")
    ]
    files = output.spark.read.load(
        [table.pattern for table in tables], "binaryFile", recursiveFileLookup=True
    )
    marker = (
        output
        / f"_input{files.agg(F.bit_xor(F.xxhash64('path', 'length', 'modificationTime'))).first()[0]}"
    )
    if output.children() and not marker.exists():
        raise DataValidationError(
            f"{output} was not made from the tables that {sf_dir} holds now; choose a new folder"
        )
    marker.touch()


def main(
    arguments: Sequence[str] | None = None, spark: SparkSession | None = None
) -> None:
    """Run or resume the pipeline and print the document count after each stage."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "--tables",
        required=True,
        help="the folder with documents, labels and benchmark",
    )
    parser.add_argument(
        "--output", required=True, help="the folder for the table of each stage"
    )
    options = parser.parse_args(arguments)
    spark = spark or build_session("corpus-pipeline")
    run(spark, options.tables, options.output)
    for table in Location(spark, options.output).children():
        print(table.name, read_output(table).count())


if __name__ == "__main__":
    main()
