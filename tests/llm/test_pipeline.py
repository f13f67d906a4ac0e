"""End-to-end pipeline tests on a synthetic corpus with low-quality text, toxic text, duplicates and PII."""

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tallygraph.llm import recipe
from tallygraph.llm.tokens import resolve_tokenizer_path
from tests.llm.corpus import documents, edge_case_rows, generate_text
from tests.support import create_arrow_table, collect_sorted_rows

CLEAN_DOCS = [(n, generate_text(n, 80 + n % 7 * 100)) for n in range(100, 300)]


def write_corpus(folder, rows, labels):
    full_rows = [
        (doc_id, text, "xx", None, text and len(text)) for doc_id, text in rows
    ]
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    pq.write_table(
        create_arrow_table([(*row[:4], row[4] or None) for row in full_rows], schema),
        folder / "documents.parquet",
    )
    pq.write_table(
        create_arrow_table(labels, "doc_id long, toxic int"), folder / "labels.parquet"
    )
    return str(folder)


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    toxic = [
        (
            n,
            f"{generate_text(n, 60)} blockhead {generate_text(-n, 30)} nitwit, blockhead",
        )
        for n in range(400, 450)
    ]
    low_quality = [
        (500, None),
        (501, "too short"),
        (502, generate_text(1, 90).replace(" ", "$$$ ")),
    ]
    duplicates = [
        CLEAN_DOCS[0],
        (600, CLEAN_DOCS[1][1]),
        (601, f"{CLEAN_DOCS[2][1]} and more"),
    ]
    with_pii = [(700, f"{generate_text(700, 90)} ann@example.org")]
    labels = [(n, 0) for n in range(100, 250)] + [(n, 1) for n in range(400, 440)]
    return write_corpus(
        tmp_path_factory.mktemp("corpus"),
        CLEAN_DOCS + toxic + low_quality + duplicates + with_pii,
        labels,
    )


def test_sequences_contain_exactly_the_clean_documents(spark, corpus):
    ids_by_doc = {}
    for doc_id, _, id_bytes in collect_sorted_rows(
        corpus_pipeline.run(spark, corpus).select("doc_id", "piece", "ids")
    ):
        ids_by_doc.setdefault(doc_id, []).extend(
            np.frombuffer(id_bytes, "<u4").tolist()
        )
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(recipe.TOKENIZER_FILENAME))
    texts = {
        doc_id: tokenizer.decode(token_ids[:-1])
        for doc_id, token_ids in ids_by_doc.items()
    }
    assert texts == {**dict(CLEAN_DOCS), 700: f"{generate_text(700, 90)} [EMAIL]"}


@pytest.mark.parametrize(("place", "n_rows"), list(enumerate([5, 12, 11, 12, 12])))
def test_each_stage_handles_edge_case_rows(spark, corpus, place, n_rows):
    docs = documents(spark, edge_case_rows())
    result = corpus_pipeline.STAGES[place][1](spark, docs, corpus)
    if place < len(corpus_pipeline.STAGES) - 1:
        assert (
            result.dtypes == docs.dtypes and len(collect_sorted_rows(result)) == n_rows
        )
    else:
        assert len(collect_sorted_rows(result.filter("piece = 0"))) == n_rows


def test_empty_input(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path, [], [])).isEmpty()
