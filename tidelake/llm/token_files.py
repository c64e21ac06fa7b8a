"""Write a corpus as binary files of token ids, and read them back.

A token file holds the ids of its documents one after another, two bytes each if the vocabulary allows and four
otherwise, then the document boundaries and the document numbers as Elias-Fano codes, then a short tail that says
where they start. A loader maps the ids into memory and asks the boundaries for any document.

Documents are partitioned and sorted by ``doc_id``, and every task writes its range as it reads it. File names are
new for each attempt. The ``_files`` table, which Spark commits at the end, lists those of the attempts that
counted, so a task that runs again leaves no double text.
"""

from __future__ import annotations

import json
import os
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidelake.llm.elias_fano import EliasFano
from tidelake.llm.packing import TOKENIZER_FILE
from tidelake.llm.storage import temporary_folder
from tidelake.llm.tokens import word_tokenizer
from tidelake.llm.words import slices
from tidelake.sources.tables import read_table

END_OF_DOCUMENT = 2
FILE_TOKENS = 1 << 28
READ_TOKENS = 1 << 20
_TAIL_BYTES = 8


class TokenFileWriter:
    """One token file, written from start to end."""

    def __init__(self, folder: str, name: str, width: int) -> None:
        files, path = fs.FileSystem.from_uri(folder)
        files.create_dir(path, recursive=True)
        self.name, self.width, self.out = name, width, files.open_output_stream(f"{path}/{name}")
        self.unnamed, self.doc_ids, self.sizes, self.tokens = 0, [], [], 0

    def add(self, doc_ids: pa.Array, ids: np.ndarray, sizes: np.ndarray) -> None:
        """Append documents: their numbers in ascending order, nulls first, all ids, and ids in each."""
        self.unnamed += doc_ids.null_count
        self.doc_ids.append(doc_ids.drop_null().cast(pa.int64()).to_numpy())
        self.sizes.append(sizes)
        self.tokens += len(ids)
        self.out.write(ids.astype(f"<u{self.width}").tobytes())

    def close(self) -> tuple[str, int, int]:
        """Write boundaries, numbers and tail. Returns the file's name, documents and tokens."""
        ends = np.cumsum(np.concatenate(self.sizes))
        bounds = EliasFano.encode(np.concatenate([[0], ends])).to_bytes()
        tail = json.dumps({"width": self.width, "tokens": self.tokens, "documents": len(ends),
                           "unnamed": self.unnamed, "bounds_bytes": len(bounds)}).encode()
        numbers = EliasFano.encode(np.concatenate(self.doc_ids)).to_bytes()
        self.out.write(bounds + numbers + tail + len(tail).to_bytes(_TAIL_BYTES, "little"))
        self.out.close()
        return self.name, len(ends), self.tokens


class TokenFile:
    """Random access to the documents of a token file."""

    def __init__(self, folder: str, name: str) -> None:
        files, path = fs.FileSystem.from_uri(folder)
        self.file = files.open_input_file(f"{path}/{name}")
        size = self.file.size()
        tail_bytes = int.from_bytes(self.file.read_at(_TAIL_BYTES, size - _TAIL_BYTES), "little")
        tail = json.loads(self.file.read_at(tail_bytes, size - _TAIL_BYTES - tail_bytes))
        self.width, self.documents, self.unnamed = tail["width"], tail["documents"], tail["unnamed"]
        start = self.width * tail["tokens"]
        codes = self.file.read_at(size - _TAIL_BYTES - tail_bytes - start, start)
        self.bounds = EliasFano.from_bytes(codes)
        self.numbers = EliasFano.from_bytes(codes[tail["bounds_bytes"]:])

    def ids(self, first: int, end: int) -> np.ndarray:
        """The ids from token number ``first`` to before ``end``."""
        return np.frombuffer(self.file.read_at((end - first) * self.width, first * self.width), f"<u{self.width}")

    def document(self, i: int) -> np.ndarray:
        """The ids of document number ``i`` of the file."""
        return self.ids(*self.bounds[np.array([i, i + 1])].tolist())

    def runs(self, most: int = READ_TOKENS) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
        """All documents in order, in runs of about ``most`` tokens: numbers, boundaries and ids."""
        for first in range(0, self.documents, 1 << 16):
            last = min(first + (1 << 16), self.documents)
            bounds = self.bounds[np.arange(first, last + 1)]
            named = self.numbers[np.arange(max(first, self.unnamed), max(last, self.unnamed)) - self.unnamed]
            doc_ids = pa.concat_arrays([pa.nulls(last - first - len(named), pa.int64()), pa.array(named)])
            a = 0
            while a < last - first:
                b = max(a + 1, int(np.searchsorted(bounds, bounds[a] + most, side="right")) - 1)
                yield doc_ids[a:b], bounds[a:b + 1], self.ids(int(bounds[a]), int(bounds[b]))
                a = b


def write_token_files(docs: DataFrame, folder: str, tokenizer_path: str, end: int = END_OF_DOCUMENT,
                      file_tokens: int = FILE_TOKENS) -> None:
    """Write the token ids of all documents under ``folder``, in ascending order of ``doc_id``.

    ``docs`` needs an integer ``doc_id`` and ``text``; other columns are ignored. Each document ends with the id
    ``end``, which is all that a null or empty text has. Rows with a null ``doc_id`` come first, rows with the same
    one in order of their text, and repeated rows are written as often as they occur. An empty table gives no
    files. A file is closed once it holds ``file_tokens``. ``folder`` is a URI that all executors can write to.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, part, out, written = word_tokenizer(tokenizer_path), TaskContext.get().partitionId(), None, []
        width = 2 if tokenizer.tokenizer.get_vocab_size() <= 1 << 16 else 4
        for batch in slices(batches, "text"):
            ids, bounds = tokenizer.encode(batch.column("text"))
            out = out or TokenFileWriter(folder, f"{part:06}-{len(written):04}-{uuid.uuid4().hex}.tokens", width)
            out.add(batch.column("doc_id"), np.insert(ids, bounds[1:], end), np.diff(bounds) + 1)
            if out.tokens >= file_tokens:
                written.append(out.close())
                out = None
        written += [out.close()] if out else []
        names, documents, tokens = zip(*written) if written else ((), (), ())
        yield pa.record_batch({"file": pa.array(names, pa.string()), "documents": pa.array(documents, pa.int64()),
                               "tokens": pa.array(tokens, pa.int64())})

    order = [F.col("doc_id"), F.col("text")]
    ranged = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions(*order)
    ranged.mapInArrow(write, "file string, documents long, tokens long").write.parquet(f"{folder}/_files")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """All documents of a folder of token files: doc_id, start (ids of all documents before it), n_tokens and ids
    (little-endian unsigned 32-bit integers). Only one row per file passes through the driver."""
    files, start = [], 0
    for r in sorted(spark.read.parquet(f"{folder}/_files").collect()):
        files.append((r["file"], start))
        start += r["tokens"]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, start in zip(*(batch.column(c).to_pylist() for c in ("file", "start"))):
                for doc_ids, bounds, ids in TokenFile(folder, name).runs():
                    edges = ((bounds - bounds[0]) * 4).astype(np.int64)
                    data = pa.Array.from_buffers(pa.large_binary(), len(doc_ids), [None, pa.py_buffer(edges), pa.py_buffer(ids.astype("<u4"))])
                    yield pa.record_batch({"doc_id": doc_ids, "start": pa.array(bounds[:-1] + start), "n_tokens": pa.array(np.diff(bounds)),
                                           "ids": data.cast(pa.binary())})

    return spark.createDataFrame(files, "file string, start long") \
        .mapInArrow(read, "doc_id long, start long, n_tokens long, ids binary")


def tokenized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every document to token files and read them back: where each one starts, its size and a checksum."""
    folder = temporary_folder(spark, "tokens")
    write_token_files(read_table(spark, data_dir, "documents"), folder, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))
    return read_token_files(spark, folder).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
