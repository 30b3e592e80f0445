"""End-to-end tests for the corpus pipeline, from edge-case documents to packed pieces."""

from collections import defaultdict

import pyarrow as pa

import corpus_pipeline
from tests.llm.corpus import documents, generate_text, with_conflicting_columns
from trackpulse.llm import bpe, queries
from trackpulse.llm.vocabulary import Vocabulary
from trackpulse.session import materialize

FOOTER = "the same footer under two documents"


def test_stages_remove_injected_defects_and_preserve_clean_documents(
    spark, tokenizer_dir
):
    clean_texts = {
        doc_id: generate_text(doc_id, 1_500, line_words=30) for doc_id in range(20)
    }
    injected_texts = {
        20: None,
        21: "too short",
        22: generate_text(22, 300).replace(" ", " ### "),
        23: clean_texts[0],
        24: f"{clean_texts[1]} more",
        25: f"{generate_text(25, 200)}\n{FOOTER}",
        None: f"{FOOTER}\n{generate_text(26, 200)}",
    }
    ids, texts = zip(*clean_texts.items(), *injected_texts.items(), (2, clean_texts[2]))
    docs = with_conflicting_columns(
        documents(spark, texts, ids), "kept", "removed", "ids"
    )
    input_dtypes, row_counts = docs.dtypes, []
    for _, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        row_counts.append(docs.count())
        docs = materialize(stage(spark, docs, "unused"))
    assert row_counts == [28, 25, 22, 22]

    ids_by_doc = defaultdict(bytes)
    for piece in docs.orderBy("start").collect():
        ids_by_doc[piece.doc_id] += piece.ids
    vocabulary = Vocabulary.from_tokenizer_file(
        tokenizer_dir / queries.PACKING_TOKENIZER
    )
    decoded = bpe.decode_ids(
        vocabulary, pa.array(ids[:-4] for ids in ids_by_doc.values())
    )
    assert dict(zip(ids_by_doc, decoded.cast(pa.string()).to_pylist())) == {
        **clean_texts,
        25: injected_texts[25],
        None: generate_text(26, 200),
    }


def test_empty_input_produces_empty_output(spark, tmp_path):
    documents(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    assert (
        corpus_pipeline.run(spark, str(tmp_path)).select("doc_id", "ids").collect()
        == []
    )
