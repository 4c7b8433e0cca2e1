import os
import sys

import pytest

ROOT = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
sys.path[:0] = [ROOT, os.path.join(ROOT, "tests")]
# Python workers import the library too.
os.environ["PYTHONPATH"] = os.pathsep.join([ROOT, os.environ.get("PYTHONPATH", "")])

from support import local_session


@pytest.fixture(scope="session")
def spark():
    yield local_session()


#: Made up for the tests: ordinary sentences, and odd rows among them.
WORDS = "the river runs past old mills and quiet fields where people meet to talk about work and rain".split()


def sentence(i: int, n: int = 30) -> str:
    return " ".join(WORDS[(i * 7 + k * (i % 5 + 1)) % len(WORDS)] + str((i * k) % 11) for k in range(n))


@pytest.fixture(scope="session")
def docs(spark):
    """Documents with nulls, empty and long texts, ties, repeats and columns that clash with results."""
    rows = [(i, sentence(i), "en", f"s{i % 4}", 0) for i in range(120)]
    rows += [(200 + i, sentence(3), "en", "s0", 0) for i in range(30)]
    rows += [(300, None, None, None, None), (301, "", "en", "s1", 0), (302, " \n\t", None, "s2", 3),
             (303, "word " * 30_000, "en", None, 9), (304, "x" * 20_000, "en", "s3", 9), (5, sentence(5), "en", "s1", 0)]
    return spark.createDataFrame([(*r, "mine", 7) for r in rows],
                                 "doc_id long, text string, lang string, source string, n_chars long, "
                                 "size string, fingerprint int").repartition(3)


@pytest.fixture(scope="session")
def no_docs(docs):
    return docs.where("doc_id < 0")
