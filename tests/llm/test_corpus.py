from leadflow.llm.corpus import filter_by_row_keys, row_key


def test_row_keys_do_not_collide_for_many_documents_with_null_ids(spark):
    docs_df = spark.range(400_000).selectExpr(
        "bigint(NULL) AS doc_id", "md5(string(id)) AS text", "id % 2 = 0 AS even"
    )
    filtered_df = filter_by_row_keys(
        docs_df, docs_df.filter("even").select(row_key().alias("row")), "anti"
    )
    assert dict(filtered_df.groupBy("even").count().collect()) == {False: 200_000}
