from random import Random

import pyarrow.parquet as pq
import pytest

from tallyloom.llm.tables import SCHEMAS
from tests.llm.support import generate_text, table, with_conflicting_columns


def _write(spark, output_dir, tables: dict[str, list]) -> str:
    for name in SCHEMAS:
        df = with_conflicting_columns(table(spark, name, tables.get(name, [])))
        pq.write_table(df.toArrow(), output_dir / f"{name}.parquet")
    return str(output_dir)


@pytest.fixture(scope="session")
def empty_corpus(spark, tmp_path_factory):
    return _write(spark, tmp_path_factory.mktemp("empty-corpus"), {})


@pytest.fixture(scope="session")
def awkward_corpus(spark, tmp_path_factory):
    """Write synthetic tables with nulls in every column, duplicate rows and IDs, a very long text and extra columns."""
    rng = Random(0)
    texts = [generate_text(rng, 60) for _ in range(40)]
    benchmark_text = generate_text(rng, 14)
    documents = [
        *[(doc_id, text, "aa", "web", len(text)) for doc_id, text in enumerate(texts)],
        *[(40 + i, "BUY!! NOW!! " * (20 + i), "aa", "ads") for i in range(20)],
        *[
            (60, texts[0], "aa", "web"),
            (1, texts[1], "aa", "web", len(texts[1])),
            (2, generate_text(rng, 50)),
        ],
        *[
            (61, None),
            (62, ""),
            (63, " \n\t"),
            (64, "12 + 34"),
            (None, generate_text(rng, 50)),
            (None,),
        ],
        *[
            (65, generate_text(rng, 60_000), None, None),
            (66, f"{generate_text(rng, 40)} {benchmark_text.upper()}. End"),
            (67, benchmark_text),
        ],
    ]
    tables = {
        "documents": documents,
        "labels": [
            *[(doc_id, int(doc_id < 40), 0) for doc_id in range(60)],
            (3, 1, 0),
            (61, 1),
            (5,),
            (None, 0, 1),
        ],
        "benchmark": [
            (9, benchmark_text),
            (10, benchmark_text),
            (10, benchmark_text),
            (None, "now buy now"),
            (11, None),
            (12, "?!"),
            (13, "12 34"),
        ],
        "embeddings": [
            (1, [1, 0], 1),
            (1, [1, 0], 1),
            (None, [1, 0.01], 1),
            (2, None, 1),
            (3, [1, 0]),
            (None,),
        ],
        "pages": [
            *[
                (1, "HTTP://A.Example.ORG/es/x?q#f", "same"),
                (1, "HTTP://A.Example.ORG/es/x?q#f", "same"),
            ],
            *[
                (2, None, None),
                (None, "", ""),
                (3, "example.org/es/", "é" * 300_000),
                (4, "x://org", "same"),
            ],
            *[
                (5, "http://É.com/de/\n", "x"),
                (6, "http://a.com:80/de/", "y"),
                (7, "http://?a=b://com/de/", "z"),
            ],
        ],
        "conversations": [
            (1, 0, "user", "Hi"),
            (1, 0, "user", "Hi"),
            (1, None, None, None),
            (None, 0, "user", "Hi"),
        ],
    }
    return _write(spark, tmp_path_factory.mktemp("awkward-corpus"), tables)
