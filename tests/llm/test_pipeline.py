"""End-to-end pipeline tests on a small corpus with one synthetic bad case per stage."""

import pytest

import corpus_pipeline
from shiftguard.runtime import create_local_df
from tests.llm.corpus import make_documents_df, generate_text, replace_words

LEAKED_TEXT = generate_text(900, 20)


@pytest.fixture
def root(spark, tmp_path):
    labels = [(doc_id, int(doc_id < 20)) for doc_id in (*range(15), 20, 21, 22)]
    create_local_df(spark, labels, "doc_id long, quality int").write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    create_local_df(
        spark, [(0, LEAKED_TEXT)], "item_id long, text string"
    ).write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path)


def test_each_stage_drops_only_expected_documents(spark, root, output):
    clean_rows = [(seed, generate_text(seed, 150)) for seed in range(20)]
    rows = [
        *clean_rows,
        *(
            (seed, generate_text(seed, 90).upper().replace(" ", "!! "))
            for seed in range(20, 25)
        ),
    ]
    rows += [(30, clean_rows[1][1]), (31, replace_words(clean_rows[2][1], {70}))]
    rows += [(32, f"{generate_text(32, 90)} {replace_words(LEAKED_TEXT, {9})}")]
    rows += [
        clean_rows[3],
        (33, None),
        (34, ""),
        (None, generate_text(35, 150)),
        (36, generate_text(36, 20_000)),
    ]
    docs_df = make_documents_df(spark, rows)
    docs_df.write.parquet(f"{root}/documents.parquet")

    encoded_rows = corpus_pipeline.run(spark, root, output=output.path).collect()
    remaining_ids = {doc_id for doc_id, _ in rows}
    for (stage_name, _), dropped_ids in zip(
        corpus_pipeline.STAGES, [set(range(20, 25)), {1, 33}, {31}, {32}]
    ):
        stage_df, remaining_ids = (
            output / stage_name
        ).read_table(), remaining_ids - dropped_ids
        assert (
            stage_df.dtypes == docs_df.dtypes
            and {row.doc_id for row in stage_df.collect()} == remaining_ids
        )
    assert len(encoded_rows) == len(remaining_ids)
    assert all(
        row.decodes_back and row.n_tokens == len(row.token_ids) and row.kept == "extra"
        for row in encoded_rows
    )


def test_empty_corpus_returns_no_rows(spark, root):
    make_documents_df(spark, []).write.parquet(f"{root}/documents.parquet")
    assert (
        corpus_pipeline.run(spark, root).select("doc_id", "token_ids").collect() == []
    )
