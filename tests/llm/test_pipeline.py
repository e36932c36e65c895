import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from ebbtide.llm.encoding import get_default_tokenizer_path
from ebbtide.llm.frames import materialize
from ebbtide.session import create_small_dataframe
from tests.llm.support import (
    collect_by_id,
    mutate_text,
    generate_text,
    with_clashing_columns,
)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
# Synthetic benchmark item.
QUESTION = generate_text(-1, 15)


def write_tables(spark, data_dir, rows):
    with_clashing_columns(create_small_dataframe(spark, rows, SCHEMA)).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    create_small_dataframe(
        spark, [(1, QUESTION)], "item_id long, text string"
    ).write.parquet(f"{data_dir}/benchmark.parquet")


def test_each_stage_removes_expected_documents_and_spans(spark, out_dir):
    clean_texts = {n: generate_text(100 + n, 40 + 100 * n) for n in range(12)}
    shared_passage = f" <{generate_text(50, 60)}> "
    dirty_texts = {
        20: None,
        21: "",
        22: "12 34",
        30: clean_texts[3],
        31: mutate_text(clean_texts[4], 1, 3),
    }
    dirty_texts[50] = f"{generate_text(51, 50)} {QUESTION}"
    overlapping_texts = {
        40: f"{generate_text(40, 80)}1{shared_passage}2{generate_text(41, 80)}",
        41: f"{generate_text(42, 80)}3{shared_passage}4{generate_text(43, 80)}",
    }
    rows = [
        (n, text, "xx" if n % 4 else None, None, None)
        for n, text in (clean_texts | dirty_texts | overlapping_texts).items()
    ]
    write_tables(
        spark, out_dir, [*rows, rows[0], (None, generate_text(60, 50), "xx", "web", 1)]
    )

    docs, dropped_ids_by_stage = spark.read.parquet(f"{out_dir}/documents.parquet"), []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        output_df = materialize(stage(spark, docs, out_dir))
        assert output_df.dtypes == docs.dtypes
        dropped_ids_by_stage.append(
            {
                row.doc_id
                for row in docs.select("doc_id")
                .subtract(output_df.select("doc_id"))
                .collect()
            }
        )
        docs = output_df
    assert dropped_ids_by_stage == [{20, 21, 22}, {None, 30, 31}, set(), {50}]
    expected = clean_texts | {
        n: text.replace(shared_passage, "") for n, text in overlapping_texts.items()
    }
    assert collect_by_id(docs, "text", "n_chars") == {
        n: (text, len(text)) for n, text in expected.items()
    }

    token_bytes = dict.fromkeys(expected, b"")
    for row in (
        corpus_pipeline.pack_sequences(spark, docs, out_dir).orderBy("piece").collect()
    ):
        token_bytes[row.doc_id] += row.ids
    decode = Tokenizer.from_file(get_default_tokenizer_path()).decode
    assert {
        n: decode(np.frombuffer(data, "<u4")[:-1].tolist())
        for n, data in token_bytes.items()
    } == expected


def test_empty_input_returns_no_sequences(spark, out_dir):
    write_tables(spark, out_dir, [])
    assert corpus_pipeline.run(spark, out_dir).isEmpty()
