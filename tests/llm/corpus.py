"""Small test corpora. All text is synthetic."""

from collections.abc import Iterable, Sequence
from random import Random

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

Row = tuple[int | None, str | None]

_SYLLABLES = (
    "an be co da el fi go ha in jo ka le mi no or pa qui re so ta un ve wi é".split()
)
_FUNCTION_WORDS = "the of and to a in is that".split()

# Column names the operators use internally, for testing name collisions.
CLASHING_NAMES = (
    "row size id digest tokens set start end bytes anchor kept removed count length offset number batch piece ids "
    "n_words votes signals label order features tests blocks payload record range tie component_id n_links"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "one",
    "Ünï côdé 😀 ＡＢＣ no break",
    "a\x0bb\x0cc\x1cd\x00e\x01 f",
    "\n\nx\n\nx",
]


def generate_prose(seed: int, num_words: int) -> str:
    """Generate sentences of synthetic words with occasional line breaks."""
    rng, parts = Random(seed), []
    for _ in range(num_words):
        synthetic_word = "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4)))
        word = rng.choice(_FUNCTION_WORDS) if rng.random() < 0.35 else synthetic_word
        parts.append(word + rng.choices([" ", ", ", ". ", ".\n"], [40, 3, 3, 1])[0])
    return "".join(parts).strip()


def apply_random_edits(text: str, seed: int, num_edits: int) -> str:
    """Apply `num_edits` random word insertions, deletions or substitutions to `text`."""
    rng, words = Random(seed), text.split()
    for _ in range(num_edits):
        position, (num_removed, num_added) = rng.randrange(len(words)), rng.choice(
            [(0, 1), (1, 0), (1, 1)]
        )
        words[position : position + num_removed] = [
            f"edit{rng.randrange(5)}"
        ] * num_added
    return " ".join(words)


def edge_case_rows(first_id: int = 9000) -> list[Row]:
    """Return rows covering null, empty, unusual and very long texts, null IDs, a duplicate ID and a duplicate row."""
    texts = [*EDGE_CASE_TEXTS, generate_prose(90, 180_000)]
    duplicate_row = (first_id - 1, generate_prose(91, 60))
    duplicate_id_rows = [
        (first_id - 2, generate_prose(92, 40)),
        (first_id - 2, generate_prose(93, 40)),
    ]
    return [
        *enumerate(texts, first_id),
        duplicate_row,
        duplicate_row,
        *duplicate_id_rows,
        (None, generate_prose(94, 40)),
        (None, None),
    ]


def create_corpus_df(
    spark: SparkSession,
    rows: Iterable[Row],
    columns: Sequence[str] = ("doc_id", "text"),
) -> DataFrame:
    """Create a three-partition DataFrame from `rows`, with an extra column for each name in `CLASHING_NAMES`."""
    schema = pa.schema(
        zip(columns, [pa.int64(), pa.string(), pa.string()], strict=False)
    )
    df = spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(columns, row, strict=True)) for row in rows], schema
        )
    )
    return df.repartition(3).withColumns(dict.fromkeys(CLASHING_NAMES, F.lit("extra")))


def read_sample_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    return [
        tuple(row.values())
        for row in pq.read_table(
            f"{data_dir}/{table_name}.parquet", columns=list(columns)
        ).to_pylist()
    ]


def run_sql(data_dir: str, statement: str, table_name: str = "documents") -> pa.Table:
    """Run a DuckDB statement against a single table in `data_dir`."""
    connection = duckdb.connect()
    connection.register(table_name, pq.read_table(f"{data_dir}/{table_name}.parquet"))
    return connection.sql(statement).to_arrow_table()
