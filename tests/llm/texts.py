"""Document test data and helpers. All texts are synthetic, and any insults are only test input."""

from collections.abc import Iterable
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c",
    "a",
    "1234 !?",
    "  leading and   inner spaces\n\n\nand a trailing one ",
    "nul\x00byte, no-break  space, em  space, mark▁ and ▁▁ alone",
    "naïve façade Ärger İstanbul é ǅ",
    "日本語のテキストには空白がありません。" * 9,
    "🧬🙂 emoji 👩‍👩‍👧 � \U0010ffff",
    "<s> </s> <unk> <0x41> <|endoftext|> we'll it's don't\n <|endoftext|>x",
    "a" * 700,
    "ab " * 300,
]

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "at start end length rank score seed index count part bucket size digest spans kept ids root "
    "block home signature lot toxic held_out is_training slice host layout shape offset cutoff"
).split()


def random_text(seed: int, num_words: int, alphabet: str = "etaoinshrdlu") -> str:
    """Generate random text whose word bigrams are unlikely to occur elsewhere."""
    rng = Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 9))) for _ in range(num_words)
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns to ``df`` whose names collide with the operators' internal columns."""
    return df.withColumns(
        {name: lit("x") for name in CONFLICTING_COLUMNS if name not in df.columns}
    )


def documents(
    spark: SparkSession,
    texts: Iterable[str | None],
    ids: Iterable | None = None,
    **extra_columns,
) -> DataFrame:
    """Create a DataFrame of ``texts`` plus conflicting columns. ``ids`` defaults to 0, 1, ..."""
    texts = pa.array(texts, pa.string())
    ids = pa.array(range(len(texts)) if ids is None else ids, pa.int64())
    extra_columns = {
        name: pa.array(values, pa.string()) for name, values in extra_columns.items()
    }
    return with_conflicting_columns(
        spark.createDataFrame(pa.table({"doc_id": ids, "text": texts, **extra_columns}))
    )


def column_by_id(data_dir: str, table_name: str, column: str) -> dict:
    """Read one column of a sample table into a dict keyed by the ID in its first column."""
    table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    return dict(zip(table.column(0).to_pylist(), table[column].to_pylist()))
