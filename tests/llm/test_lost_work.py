"""Fault tolerance tests: results must be unchanged after task failures and loss of shuffle output."""

from functools import partial

import corpus_pipeline
from tests.faults import assert_fault_tolerant
from tests.support import data_folder
from trendspark.llm import chat, queries, spelling
from trendspark.llm.licenses import scan_licenses


def licenses_by_language(spark, data_dir):
    # The file paths are synthetic.
    path_expr = (
        "concat(lang, if(doc_id % 100 = 0, '/LICENSE-', '/text-'), doc_id) as path"
    )
    docs = queries.read_table(spark, data_dir, "documents")
    return scan_licenses(
        docs.selectExpr("doc_id", "source as repository", path_expr, "text")
    )


def split_conversations(spark, data_dir):
    turns = queries.read_table(spark, data_dir, "conversations")
    return chat.conversation_digests(chat.prefix_examples(turns, part_chars=3000))


def spelling_variants(spark, data_dir):
    words = spelling.extract_words(queries.read_table(spark, data_dir, "documents"))
    return spelling.group_variants(spelling.count_words(words))


def test_jobs_that_shuffle_or_write_files_are_fault_tolerant(spark):
    jobs = [
        queries.nearest_embeddings,
        queries.repeated_passages,
        queries.token_file_contents,
        queries.archived_pages,
        queries.best_matching_documents,
        licenses_by_language,
        split_conversations,
        spelling_variants,
        corpus_pipeline.run,
    ]
    get_shuffle_cleanup_conf = partial(
        spark.conf.get, "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    )
    original_conf = get_shuffle_cleanup_conf()
    assert_fault_tolerant(
        spark, [partial(job, spark, data_folder("sf0.01")) for job in jobs]
    )
    assert get_shuffle_cleanup_conf() == original_conf
