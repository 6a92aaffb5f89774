import pytest

from tests.llm.support import EDGE_CASE_TEXTS, prose, write_corpus


@pytest.fixture(scope="session")
def odd_corpus(spark, tmp_path_factory) -> str:
    with_boilerplate = [f"{prose(n % 9)}\n Home | About " for n in range(30)]
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *with_boilerplate,
        with_boilerplate[1].replace(" ", "  "),
    ]
    # One synthetic URL attempts header injection.
    urls = [None, "", "https://a.example/é x\r\nInjected: 1", "https://b.example/"]
    return write_corpus(
        tmp_path_factory.mktemp("odd corpus"),
        documents=[
            (7 * n - 20, text, None, [None, "a", "b", "c"][n % 4], None)
            for n, text in enumerate(texts)
        ],
        labels=[(7 * n - 20, [1, 0, None, 1][n % 4], None) for n in range(70)],
        pages=[
            (50 - n, urls[n % 4], html)
            for n, html in enumerate([*texts, *["é" * 50, "x" * 99] * 2])
        ],
    )


@pytest.fixture(scope="session")
def empty_corpus(spark, tmp_path_factory) -> str:
    return write_corpus(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample_snapshot", "odd_corpus"])
def corpus(request) -> str:
    """Parametrize over the sample and edge-case corpora. The latter runs with large-scale query plans."""
    if request.param == "odd_corpus":
        request.getfixturevalue("shuffled_as_at_scale")
    return request.getfixturevalue(request.param)
