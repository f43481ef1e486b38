"""The whole pipeline on a small corpus made here."""

import os
import random
from hashlib import sha256

import pytest
from tokenizers import Tokenizer

import corpus_pipeline

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars int, kept string, `n_words` long"


def sentence(r: random.Random, words: int) -> str:
    return " ".join("".join(r.choices("abcdefghij", k=r.randint(3, 8))) for _ in range(words))


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """Invented documents: good ones, junk, a near copy, a benchmark leak, a shared line, NULLs and repeated rows."""
    r, folder = random.Random(6), str(tmp_path_factory.mktemp("corpus"))
    good = {i: sentence(r, 80) for i in range(10)}
    item, line = sentence(r, 25), sentence(r, 12)
    texts = good | {
        20: "spam " * 50, 21: "too short", 22: None, 23: "", 24: good[3] + " extra", 25: f"{sentence(r, 40)} {item} {sentence(r, 40)}",
        26: f"{sentence(r, 60)}\n{line}", 27: f"{line}\n{sentence(r, 60)}", 28: good[4].replace(" ", "\n", 40).replace("\n", " ", 39),
    }
    rows = [(i, t, "en", None, None if t is None else len(t), "mine", 7) for i, t in texts.items()]
    tables = {
        "documents": spark.createDataFrame([*rows, rows[0]], DOCUMENTS),
        "labels": spark.createDataFrame([(i, 1, 0) for i in [*range(10), 25, 26, 27, 28]] + [(None, 1, None)], "doc_id long, quality int, toxic int"),
        "benchmark": spark.createDataFrame([(1, item), (2, None)], "item_id long, text string"),
    }
    for name, rows in tables.items():
        rows.write.parquet(f"{folder}/{name}.parquet")
    return folder, texts, line


def test_each_stage_takes_effect(spark, corpus):
    folder, texts, line = corpus
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    left = []
    for n, (_, stage) in enumerate(corpus_pipeline.STAGES[:-1]):
        kept = stage(spark, docs, folder)
        assert kept.dtypes == docs.dtypes
        kept.write.parquet(f"{folder}/stage-{n}")
        docs = spark.read.parquet(f"{folder}/stage-{n}")
        left.append(sorted(row.doc_id for row in docs.collect()))
        assert all((row.kept, row.n_words) == ("mine", 7) for row in docs.collect())
    assert left[0] == [0, *range(10), 24, 25, 26, 27, 28]
    # Document 24 lost its only line, 28 is the text of 4 over two lines, and 25 holds a benchmark item.
    assert left[2] == [*range(10), 24, 25, 26, 27] and left[3] == [*range(10), 24, 26, 27]
    final = {row.doc_id: row.text for row in docs.collect()}
    assert final[24] == "" and final[26] == texts[26] and final[27] == texts[27].removeprefix(f"{line}\n")

    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    tokens = corpus_pipeline.run(spark, folder).collect()
    assert {row.doc_id: row.n_tokens for row in tokens} == {i: len(library.encode(t, add_special_tokens=False).ids) for i, t in final.items()}
    assert all(row.decoded_sha256 == sha256(final[row.doc_id].encode()).hexdigest() for row in tokens)


def test_no_documents(spark, corpus, tmp_path):
    folder, *_ = corpus
    for name in ("documents", "labels", "benchmark"):
        spark.read.parquet(f"{folder}/{name}.parquet").limit(0).write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
