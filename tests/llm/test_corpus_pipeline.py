"""End-to-end pipeline tests on the sample corpus with synthetic bad records injected."""

from unittest.mock import patch

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from starsift.llm import jobs
from starsift.llm.tokens import resolve_tokenizer_path
from starsift.sources.store import Store
from starsift.sources.tables import read_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    random_sentences,
    read_column_by_id,
)


def test_each_stage_removes_expected_defects(spark, medium_tables, tmp_path):
    source_docs = pq.read_table(f"{medium_tables}/documents.parquet")
    quality = read_column_by_id(medium_tables, "labels", "quality")
    english_rows = [row for row in source_docs.to_pylist() if row["lang"] == "en"]
    high_quality_texts = [
        row["text"] for row in english_rows if quality.get(row["doc_id"])
    ]
    # Reversing the word order keeps the language but avoids sharing spans with other documents.
    first, second, third = [
        " ".join(reversed(text.split()))
        for text in dict.fromkeys(high_quality_texts)
        if 3000 < len(text) < 6000
    ][:3]
    shared_span = " ".join(third.split()[:70]) + "."
    injected = {
        -1: first + " and more",
        -2: f"{second}\n{shared_span}",
        -3: first.replace(" ", " ### "),
        -4: random_sentences(1, 30, letters="абвгдежзиклмн"),
        -5: first,
        -6: f"{shared_span}\n{' '.join(third.split()[70:])}",
        **{-10 - i: text for i, text in enumerate(EDGE_CASE_TEXTS)},
    }
    rows = [
        {"doc_id": i, "text": text, "lang": None if i == -4 else "en"}
        for i, text in injected.items()
    ]
    docs = pa.concat_tables(
        [source_docs, pa.Table.from_pylist(rows + rows, source_docs.schema)]
    )
    pq.write_table(docs, tmp_path / "documents.parquet")
    pq.write_table(
        pq.read_table(f"{medium_tables}/labels.parquet"), tmp_path / "labels.parquet"
    )

    output_dir = str(tmp_path / "output")
    sequences = corpus_pipeline.run(spark, str(tmp_path), output_dir).collect()
    stage_dfs = [
        Store(spark, output_dir).read(name) for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(df.columns == source_docs.column_names for df in stage_dfs)
    retained_ids = [
        {row.doc_id for row in df.filter("doc_id < 0").collect()} for df in stage_dfs
    ]
    assert retained_ids == [
        {-1, -2, -4, -5, -6},
        {-1, -2, -5, -6},
        {-2, -5, -6},
        {-2, -5, -6},
    ]

    final_docs = collect_by_id(stage_dfs[-1])
    assert [final_docs[i].text for i in (-2, -5, -6)] == [
        f"{second}\n",
        first,
        injected[-6],
    ]
    assert all(row.n_chars == len(row.text) for row in final_docs.values())
    tokenizer = Tokenizer.from_file(
        str(resolve_tokenizer_path(jobs.BPE_VOCABULARY_FILE))
    )
    expected_token_count = sum(
        len(tokenizer.encode(row.text).ids) + 1 for row in final_docs.values()
    )
    assert sum(row.n_tokens for row in sequences) == expected_token_count
    assert {doc_id for row in sequences for doc_id in row.doc_ids} == final_docs.keys()

    with patch.object(Store, "write", side_effect=AssertionError("a stage ran again")):
        assert corpus_pipeline.run(spark, str(tmp_path), output_dir).count() == len(
            sequences
        )


@pytest.mark.parametrize("rows", [0, 60])
def test_stages_preserve_columns_with_conflicting_names(spark, small_tables, rows):
    names = [
        "kept",
        "score",
        "n_words",
        "component_id",
        "n_removed",
        "id",
        "row",
        "rest",
        "length",
    ]
    docs = read_table(spark, small_tables, "documents").filter(f"doc_id < {rows}")
    docs = docs.selectExpr("*", *(f"'own' AS {name}" for name in names))
    for _, stage in corpus_pipeline.STAGES[:-1]:
        input_dtypes, docs = docs.dtypes, stage(spark, docs, small_tables).checkpoint()
        assert docs.dtypes == input_dtypes
    assert {value for row in docs.select(*names).collect() for value in row} <= {"own"}
    assert corpus_pipeline.pack_sequences(spark, docs, small_tables).isEmpty() == (
        rows == 0
    )
