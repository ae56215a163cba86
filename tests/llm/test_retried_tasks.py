"""Tests that operators which persist or write data return the same result after task retries."""

import pytest

from starsift.llm import jobs, warc
from starsift.llm.jaccard import JaccardJoin
from starsift.llm.packing import SequencePacker
from starsift.llm.span_dedup import SpanDeduplicator
from starsift.llm.tokens import JsonTokenizer, resolve_tokenizer_path
from starsift.sources.scratch import materialize, new_folder
from tests.llm.corpus import documents, random_sentences
from tests.support import collect_sorted_rows
from tests.test_retries import fail_first_task_attempt


def packed(docs):
    packer = SequencePacker(window=256)
    tokenizer = JsonTokenizer(resolve_tokenizer_path(jobs.BPE_VOCABULARY_FILE))
    return packer.sequences(packer.cut(docs, tokenizer))


def archived(docs):
    archive_dir = new_folder(docs.sparkSession, "archives")
    warc.write_archives(
        docs.selectExpr("*", "'u' AS url"), archive_dir, id_col="doc_id", html="text"
    )
    entries = warc.read_archives(docs.sparkSession, archive_dir)
    return entries.select("page_id", "record_type", "payload", "reason")


@pytest.mark.parametrize(
    "operator", [JaccardJoin().deduplicate, SpanDeduplicator().apply, packed, archived]
)
def test_task_retries_do_not_change_results(spark, operator):
    docs = materialize(
        documents(spark, [(i, random_sentences(i % 20, 9 + i % 3)) for i in range(90)])
    )
    assert collect_sorted_rows(
        operator(fail_first_task_attempt(docs))
    ) == collect_sorted_rows(operator(docs))
