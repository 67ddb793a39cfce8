import corpus_pipeline
from tests.llm.support import generate_text, with_conflicting_columns
from tests.llm.test_queries import write_corpus
from tests.support import collect_sorted_rows
from tillflow.llm.corpus import DOCUMENTS
from tillflow.scratch import materialize


def test_each_stage_removes_expected_content_and_preserves_clean_documents(
    spark, tmp_path
):
    clean_text = generate_text(200, "clean")
    shared_line = generate_text(60, "passage")
    benchmark_text = generate_text(20, "leak")
    texts = {
        1: clean_text,
        2: f"{generate_text(40, 2)}\n{shared_line}",
        3: f"{shared_line}\n{generate_text(40, 3)}",
        4: clean_text.replace(" ", " inserted ", 2),
        5: f"{generate_text(100, 5)} {benchmark_text}",
        6: "spam " * 50,
        7: None,
        8: generate_text(20_000, "long"),
        None: generate_text(30, "no id"),
    }
    rows = [
        (doc_id, text, None, "web", text and len(text))
        for doc_id, text in texts.items()
    ]
    data_dir = write_corpus(
        tmp_path, documents=rows + rows[:1], benchmark=[(1, benchmark_text)]
    )

    docs, doc_ids_by_stage = DOCUMENTS.read(spark, data_dir), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, with_conflicting_columns(docs), data_dir), name)
        assert dict(docs.dtypes) == DOCUMENTS.columns
        doc_ids_by_stage[name] = [
            doc_id for (doc_id,) in collect_sorted_rows(docs, "doc_id")
        ]
    assert doc_ids_by_stage == {
        "quality_rules": [None, 1, 1, 2, 3, 4, 5, 8],
        "line_dedup": [None, 1, 1, 2, 3, 4, 5, 8],
        "near_dedup": [None, 1, 2, 3, 5, 8],
        "decontamination": [None, 1, 2, 3, 8],
    }
    texts[3] = generate_text(40, 3)
    assert all(
        (row.text, row.n_chars) == (texts[row.doc_id], len(row.text))
        for row in docs.collect()
    )
    packed_df = corpus_pipeline.pack(spark, docs, data_dir)
    assert collect_sorted_rows(
        corpus_pipeline.run(spark, data_dir)
    ) == collect_sorted_rows(packed_df)


def test_empty_corpus_yields_no_pieces(spark, tmp_path):
    assert collect_sorted_rows(corpus_pipeline.run(spark, write_corpus(tmp_path))) == []
