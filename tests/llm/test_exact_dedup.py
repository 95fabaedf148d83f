from __future__ import annotations

from lotline.llm.exact_dedup import exact_duplicates
from tests.llm.samples import collect_by_doc_id, make_documents_df


def test_groups_duplicates_across_tree_aggregation_rounds(spark):
    docs = spark.range(90, numPartitions=7).selectExpr(
        "id AS doc_id", "if(id % 3 = 0, 'hot', string(id % 40)) AS text"
    )
    texts = dict(docs.collect())
    result = exact_duplicates(docs, round_bits=1)
    plan = result._jdf.queryExecution().executedPlan().toString()
    assert plan.count("SortAggregate") == 2 * 3 and "Python" not in plan
    for doc_id, row in collect_by_doc_id(result).items():
        group = [other_id for other_id, text in texts.items() if text == texts[doc_id]]
        assert (row.keep_id, row.group_size, row.kept) == (
            min(group),
            len(group),
            doc_id == min(group),
        )


def test_ignore_case_is_opt_in_and_ascii_only(spark):
    docs = make_documents_df(
        spark, {1: "Café", 2: "CAFé", 3: "cafÉ", 4: None, 5: "", 6: " "}
    )
    case_sensitive = collect_by_doc_id(exact_duplicates(docs))
    case_insensitive = collect_by_doc_id(
        exact_duplicates(docs, keep="largest", ignore_case=True)
    )
    assert [case_sensitive[n].keep_id for n in range(1, 7)] == [1, 2, 3, 4, 4, 6]
    assert [case_insensitive[n].keep_id for n in range(1, 7)] == [2, 2, 3, 5, 5, 6]
