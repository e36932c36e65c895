from pyspark.sql.functions import expr, lit, xxhash64

from ebbtide.llm.frames import probe_bloom_filter, deduplicate_by_id, split_by_ids
from ebbtide.session import create_small_dataframe
from tests.llm.support import collect_by_id, make_documents, with_clashing_columns


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    ids_df = spark.range(0, 2_000_000, 2)
    candidates_df = probe_bloom_filter(
        spark.range(2_000_000), ids_df, xxhash64("id")
    ).filter("may_be_listed")
    counts_by_membership = dict(
        candidates_df.groupBy(expr("row.id % 2 = 0")).count().collect()
    )
    assert (
        counts_by_membership[True] == 1_000_000 and counts_by_membership[False] < 1_000
    )


def test_split_by_ids_matches_int_and_long_keys(spark):
    df = spark.range(100).selectExpr("int(id) AS doc_id")
    ids_df = spark.range(3).selectExpr("id AS doc_id")
    candidates_df, unmatched_df = split_by_ids(df, ids_df)
    assert (
        sorted(row.doc_id for row in candidates_df.collect()) == [0, 1, 2]
        and unmatched_df.count() == 97
    )


def test_deduplicate_keeps_one_row_per_id(spark):
    docs = with_clashing_columns(
        make_documents(spark, ["b", "a", "a", None, "c", "d"], [1, 1, 1, 2, 3, None])
    )
    deduplicated_df = deduplicate_by_id(
        docs.withColumns({name: lit(0) for name in ("word", "mask", "bits", "copies")})
    )
    assert deduplicated_df.columns == [*docs.columns, "word", "mask", "bits", "copies"]
    assert collect_by_id(deduplicated_df, "text") == {1: "a", 2: None, 3: "c"}


def test_deduplicate_supports_string_ids(spark):
    pages = create_small_dataframe(
        spark, [("p", "b"), ("p", "a"), ("q", None)], "url string, text string"
    )
    assert sorted(map(tuple, deduplicate_by_id(pages, "url").collect())) == [
        ("p", "a"),
        ("q", None),
    ]
