from answermill.llm.boilerplate import remove_boilerplate
from tests.llm.support import (
    assert_clashing_columns_survive,
    make_df,
    with_clashing_columns,
)
from tests.support import assert_same_rows


def test_removes_lines_by_distinct_site_count_not_frequency(spark):
    rows = [
        *((doc_id, f"own menu\ntext {doc_id}", "a") for doc_id in range(400)),
        *[(400, "shared\n\nfirst\n shared\r", "a")] * 2,
        (None, "\nsecond\nshared\ntwo sites", "b"),
        (402, "shared", None),
        (403, "two sites\n", "c"),
        (404, None, "d"),
    ]
    cleaned = remove_boilerplate(
        with_clashing_columns(make_df(spark, rows)).selectExpr(
            "*", "0 AS removed_lines"
        )
    )
    expected = [
        *((doc_id, text, []) for doc_id, text, _ in rows[:400]),
        *[(400, "\nfirst", [0, 3])] * 2,
        (None, "\nsecond\ntwo sites", [2]),
        (402, "", [0]),
        (403, "two sites\n", []),
        (404, "", []),
    ]
    assert_same_rows(cleaned.select("doc_id", "text", "removed_lines"), expected)
    assert_clashing_columns_survive(cleaned)


def test_exact_counts_correct_coarse_sketch_near_threshold(spark, shuffled_as_at_scale):
    rows = [
        (site, "\n".join(f"on {n} sites" for n in range(site + 1, 400)), f"site{site}")
        for site in range(399)
    ]
    cleaned = remove_boilerplate(
        make_df(spark, rows).repartition(5), min_sites=100, sketch_bits=4
    )
    expected = [
        (site, "\n".join(f"on {n} sites" for n in range(site + 1, 100)))
        for site in range(399)
    ]
    assert_same_rows(cleaned.select("doc_id", "text"), expected)
