"""Count the tokens of texts without keeping them.

Texts are encoded in Arrow functions that return lengths only. Each call takes a
block of about the same number of bytes, whatever the number of texts in it, and long
texts are cut where that can't change their tokens. So a task's memory depends on
neither the length of the texts nor their tokens. Units that come again, as most words
do, are looked up.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from odflow.llm.encoders import Remembered, cut_units, led_by_space, load_pieces, load_tokenizer
from odflow.llm.tables import read_table
from odflow.llm.words import text_blocks

LIMIT = 2048


@lru_cache(maxsize=1)
def _counter(kind: str, model: bytes) -> tuple[Remembered, Callable[[list[str]], np.ndarray]]:
    """What this Python worker remembers, and a function giving the number of tokens of units."""
    if kind == ".model":
        pieces = load_pieces(model)  # puts the unit's space in front itself
        return Remembered(1), lambda units: np.array([[len(ids)] for ids in pieces.encode([unit[1:] for unit in units], num_threads=1)], np.int64)
    tokenizer = load_tokenizer(model)
    return Remembered(1), lambda units: np.array([[len(found)] for found in tokenizer.encode_batch_fast(units, add_special_tokens=False)], np.int64)


def token_counter(tokenizer_path: str) -> Callable[[Column | str], Column]:
    """A column function giving the number of tokens of a text, as the file's own library encodes it.

    The path names a ``tokenizers`` JSON file or a SentencePiece ``.model``. No begin,
    end or other special tokens are added; names of special tokens inside a text count
    as that library reads them. Null and empty texts have no tokens. The file is read
    here and sent to the executors.
    """
    kind = os.path.splitext(tokenizer_path)[1]
    with open(tokenizer_path, "rb") as file:
        model = SparkSession.active().sparkContext.broadcast(file.read())

    @F.arrow_udf("long")
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        remembered, lengths = _counter(kind, model.value)
        for texts in batches:
            counts = [np.zeros(0, np.int64)]
            for _, _, data, bounds in text_blocks(texts):
                if kind == ".model":
                    data, bounds = led_by_space(data, bounds)
                starts, ends, units = cut_units(data, bounds)
                total = np.append(0, np.cumsum(remembered.get(data, starts, ends, lengths)))
                stops = np.append(0, np.cumsum(units))
                counts.append(total[stops[1:]] - total[stops[:-1]])
            yield pa.array(np.concatenate(counts))

    return count


def count_tokens(docs: DataFrame, tokenizer_path: str, limit: int = LIMIT) -> DataFrame:
    """Add n_bytes, n_tokens and over_limit to every row of docs, from its column ``text``.

    Columns of these names are replaced, all others kept. Each row is counted by
    itself, also where rows repeat; null and empty texts have no bytes or tokens. No
    rows give no rows.
    """
    n_tokens = token_counter(tokenizer_path)("text")
    counted = docs.withColumns({"n_bytes": F.coalesce(F.octet_length("text"), F.lit(0)).cast("long"), "n_tokens": n_tokens})
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def counted_documents(spark: SparkSession, data_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """Every document's length in bytes and tokens, and whether it is over 2,048 tokens.

    tokenizer_path defaults to ``word_bpe_49k.json`` in the folder TOKENIZER_DIR.
    """
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return count_tokens(docs, path).select("doc_id", "n_bytes", "n_tokens", "over_limit")
