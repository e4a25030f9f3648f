"""Token ids of whole documents, and documents from token ids, on Spark."""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from warestar.llm.bpe import BytePairCodec, BytePairDecoder
from warestar.llm.worker import once_per_worker

VOCABULARY = "byte_bpe_50k.json"


def read_vocabulary(folder: str | None = None, name: str = VOCABULARY) -> str:
    """A vocabulary file's content; the folder defaults to ``TOKENIZER_DIR``."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def _made_once(kind: type[BytePairDecoder], vocabulary: str) -> BytePairDecoder:
    return once_per_worker((kind.__name__, hashlib.sha256(vocabulary.encode()).digest()), lambda: kind(vocabulary))


def encode_documents(spark: SparkSession, docs: DataFrame, vocabulary: str, id_col: str = "doc_id",
                     text_col: str = "text", with_decoded: bool = False) -> DataFrame:
    """``doc_id`` and ``ids`` (array of int) of every whole text.

    With ``with_decoded`` also ``decoded``, the text that the ids stand for, made in
    the same pass by the same tables.  NULL and empty texts have no ids.  One row per input row; other columns of
    ``docs`` play no part.
    """
    shared = spark.sparkContext.broadcast(vocabulary)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _made_once(BytePairCodec, shared.value)
        for batch in batches:
            for part in (batch.slice(k, 500) for k in range(0, len(batch), 500)):
                ids = [codec.encode(text.as_py() or "") for text in part.column("text")]
                columns = {"doc_id": part.column("doc_id"), "ids": pa.array(ids, pa.list_(pa.int32()))}
                if with_decoded:
                    columns["decoded"] = pa.array(map(codec.decode, ids), pa.string())
                yield pa.RecordBatch.from_pydict(columns)

    return (docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
            .mapInArrow(encode, f"doc_id {dict(docs.dtypes)[id_col]}, ids array<int>" + ", decoded string" * with_decoded))


def decoded(spark: SparkSession, ids: Column, vocabulary: str) -> Column:
    """The text of a column of id lists; NULL ids give an empty text."""
    shared = spark.sparkContext.broadcast(vocabulary)

    @F.arrow_udf("string")
    def decode(column: pa.Array) -> pa.Array:
        codec = _made_once(BytePairDecoder, shared.value)
        texts = []
        for part in (column.slice(k, 500) for k in range(0, len(column), 500)):
            ends = np.cumsum(part.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))
            ids = part.flatten().to_numpy(zero_copy_only=False).tolist()
            texts += [codec.decode(ids[start:end]) for start, end in zip([0, *ends[:-1]], ends)]
        return pa.array(texts, pa.string())

    return decode(ids)
