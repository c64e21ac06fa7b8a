import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from tests.llm.samples import SCHEMA, documents, words
from tidelake.llm.elias_fano import EliasFano
from tidelake.llm.packing import TOKENIZER_FILE
from tidelake.llm.token_files import TokenFile, read_token_files, write_token_files


@pytest.mark.parametrize("values", [
    [], [0], [-5], [7] * 1000, [0, 2**62], [-2**63, 0, 2**63 - 1], range(0, 5000, 7),
    np.cumsum(np.random.default_rng(1).integers(0, 900, 3000)), np.cumsum(np.random.default_rng(2).zipf(1.3, 2000) % 10**9)],
    ids=str)
def test_elias_fano_round_trip(values):
    values = np.array(list(values), dtype=np.int64)
    code = EliasFano.from_bytes(EliasFano.encode(values).to_bytes())
    assert code[np.arange(len(values))].tolist() == values.tolist()
    mixed = np.random.default_rng(3).permutation(len(values))
    assert code[mixed].tolist() == values[mixed].tolist()


def test_boundaries_need_little_space():
    ends = np.cumsum(np.random.default_rng(4).integers(1, 1000, 100_000))
    assert 8 * len(EliasFano.encode(ends).to_bytes()) < 12 * len(ends)  # a plain table takes 64 bits each


def tokenizer_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


@pytest.mark.parametrize("file_tokens", [1 << 28, 500])
def test_token_files_hold_what_the_tokenizer_says(spark, tmp_path, file_tokens):
    more = [(i, " ".join(words(i, 60)), None, None, "x", 0) for i in range(-40, 0)] + [(None, "no number", None, None, "x", 0)]
    docs = documents(spark).unionByName(spark.createDataFrame(more, SCHEMA))
    tokenizer, want, start = Tokenizer.from_file(tokenizer_path()), [], 0
    for r in sorted(docs.collect(), key=lambda r: (r["doc_id"] is not None, r["doc_id"] or 0)):
        ids = np.array([*tokenizer.encode(r["text"] or "", add_special_tokens=False).ids, 2], dtype="<u4")
        want.append((r["doc_id"], start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    folder = f"file://{tmp_path}/tokens"
    write_token_files(docs, folder, tokenizer_path(), file_tokens=file_tokens)
    got = read_token_files(spark, folder).collect()
    assert [(r["doc_id"], r["start"], r["n_tokens"], zlib.crc32(r["ids"])) for r in sorted(got, key=lambda r: r["start"])] == want
    largest = max(spark.read.parquet(f"{folder}/_files").collect(), key=lambda r: r["documents"])
    file = TokenFile(folder, largest["file"])
    assert sum(len(file.document(i)) for i in range(file.documents)) == largest["tokens"]


def test_files_of_no_documents(spark, tmp_path):
    write_token_files(spark.createDataFrame([], SCHEMA), str(tmp_path / "none"), tokenizer_path())
    assert read_token_files(spark, str(tmp_path / "none")).count() == 0
