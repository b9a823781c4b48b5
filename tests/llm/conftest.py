import pytest

from isotherm.llm.subwords import Subwords
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text, write_corpus


@pytest.fixture(scope="session")
def subwords(spark) -> Subwords:
    return Subwords.load(spark)


@pytest.fixture(scope="session")
def odd_corpus(tmp_path_factory) -> str:
    """Write edge-case and duplicate texts, plus short, empty and duplicate benchmark items."""
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(seed % 25, 20 + 7 * (seed % 25)) for seed in range(34)),
    ]
    sources = ["b", "B", None, "é", "", "\uffff", "😀"]
    leaked_words = generate_text(3, 41).split()
    items = [
        " ".join(leaked_words[5:20]).upper(),
        ", ".join(leaked_words[12:30]),
        "two words",
        None,
        "?!",
        "x",
    ]
    return write_corpus(
        tmp_path_factory.mktemp("corpus"),
        documents=[
            (7 * n - 20, text, sources[n % len(sources)])
            for n, text in enumerate(texts)
        ],
        labels=[(7 * n - 20, int(n >= 13), [0, 1, None][n % 3]) for n in range(50)],
        benchmark=[
            *zip([9, 10, 100, 4, 5, 9], items),
            (11, "same " * 12),
            (2, "TWO-words"),
        ],
    )


@pytest.fixture(params=["sample_dir", "odd_corpus"])
def corpus_dir(request) -> str:
    """Parametrize a test over the sample and edge-case corpora."""
    return request.getfixturevalue(request.param)
