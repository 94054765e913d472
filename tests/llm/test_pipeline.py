"""Tests for the corpus pipeline on synthetic, edge-case and empty inputs."""

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.helpers import get_file_mtimes
from tests.llm.conftest import write_tables
from tests.llm.corpus import SYLLABLES, generate_text, words


def read_stage_outputs(output_dir):
    return [pq.read_table(output_dir / name) for name, _ in corpus_pipeline.STAGES]


def test_each_stage_removes_only_its_target_documents(spark, tmp_path):
    languages = list(SYLLABLES) * 30
    docs = [
        (doc_id, generate_text(doc_id, 80, lang), lang)
        for doc_id, lang in enumerate(languages)
    ]
    # Add synthetic low-quality text, numeric-only text, duplicates and benchmark contamination.
    docs += [
        (doc_id, "### ".join(words(doc_id, 80)), "aa") for doc_id in range(100, 130)
    ]
    docs += [(doc_id, f"{doc_id} 17. 4 21", "aa") for doc_id in range(200, 210)]
    docs += [(300, docs[0][1], "aa"), (301, f"{docs[3][1]} more", "aa")]
    docs += [(400, f"{generate_text(400)} {generate_text(999, 15)}", "aa")]
    labels = [
        (doc_id, int(not 100 <= doc_id < 130)) for doc_id, *_ in docs if doc_id % 4
    ]
    tables = {
        "documents": docs,
        "labels": labels,
        "benchmark": [(1, generate_text(999, 15))],
    }
    input_dir = write_tables(tmp_path, tables)
    output_dir = tmp_path / "out"

    tokenized_rows = corpus_pipeline.run(spark, input_dir, str(output_dir)).collect()
    retained_ids = [
        {doc[0] for doc in docs},
        *(set(table["doc_id"].to_pylist()) for table in read_stage_outputs(output_dir)),
    ]
    removed_ids = [
        before - after for before, after in zip(retained_ids, retained_ids[1:])
    ]
    assert removed_ids == [
        set(range(100, 130)),
        set(range(200, 210)),
        {300, 301},
        {400},
        set(),
    ]
    assert all(
        row.is_lossless and row.n_tokens == len(row.ids) > 0 for row in tokenized_rows
    )
    report = corpus_pipeline.report(spark, input_dir, str(output_dir))
    assert [report["documents"], *report["kept"].values()] == list(
        map(len, retained_ids)
    )
    assert report["tokens"] == sum(row.n_tokens for row in tokenized_rows)

    original_mtimes = get_file_mtimes(output_dir)
    assert corpus_pipeline.run(spark, input_dir, str(output_dir)).count() == len(
        languages
    )
    write_tables(tmp_path, tables | {"benchmark": [(1, generate_text(5, 15))]})
    with pytest.raises(ValueError, match="was started with"):
        corpus_pipeline.run(spark, input_dir, str(output_dir))
    assert get_file_mtimes(output_dir) == original_mtimes


def test_filters_do_not_modify_edge_case_rows(spark, odd_corpus, tmp_path):
    assert corpus_pipeline.run(spark, odd_corpus, str(tmp_path)).count() > 0
    source = pq.read_table(f"{odd_corpus}/documents.parquet")
    for table in read_stage_outputs(tmp_path)[:-1]:
        assert table.column_names == source.column_names
        assert all(row in source.to_pylist() for row in table.to_pylist())


def test_empty_corpus_produces_empty_output(spark, empty_corpus):
    assert corpus_pipeline.run(spark, empty_corpus).collect() == []
