"""The corpus pipeline stage by stage: what goes, what stays, and that nothing else is lost."""

import os
import random

import pytest

import corpus_pipeline
from factorlab.llm.secret_scan import find_secrets
from factorlab.llm.simhash import simhash_groups

# Made up: a secret, random letters, and copies of a real document under new ids.
SECRET = 'db_password = "k9$Tq!2vLz8#"'
NOISE = "".join(random.Random(3).choices("abcdefghijklmnopqrstuvwxyz    ", k=900))


@pytest.fixture(scope="module")
def stages(spark, data_root):
    """The rows that enter the first stage, and those that leave each one, by stage name."""
    folder = os.path.join(data_root, "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    good = docs.join(spark.read.parquet(f"{folder}/labels.parquet").where("quality = 1"), "doc_id", "left_semi").where("length(text) > 500").orderBy("doc_id").first().asDict()
    added = [good | {"doc_id": -1, "text": good["text"] + "\n" + SECRET}, good | {"doc_id": 10**9}, good | {"doc_id": 10**9}, good | {"doc_id": 10**9 + 1, "text": NOISE, "lang": None}]
    docs = docs.unionByName(spark.createDataFrame([tuple(r[c] for c in docs.columns) for r in added], docs.schema)).checkpoint()
    found = {"start": docs}
    for name, stage in corpus_pipeline.STAGES:
        docs = found[name] = stage(spark, docs, folder).checkpoint()
    return found


def ids(df):
    return [r.doc_id for r in df.select("doc_id").collect()]


def test_stages_return_documents_and_add_none(stages):
    names = ["start", *[name for name, _ in corpus_pipeline.STAGES]]
    assert names == ["start", "quality", "language", "near_duplicates", "secrets", "packing"]
    for before, after in zip(names, names[1:-1]):
        assert stages[after].columns == stages["start"].columns
        assert set(ids(stages[after])) <= set(ids(stages[before]))


def test_clean_documents_stay_and_random_letters_go(spark, data_root, stages):
    good = set(ids(spark.read.parquet(os.path.join(data_root, "sf0.001", "labels.parquet")).where("quality = 1")))
    start, kept = set(ids(stages["start"])), set(ids(stages["language"]))
    assert len(good & kept) >= 0.98 * len(good & start)
    assert 10**9 + 1 not in kept and {-1, 10**9} <= kept


def test_one_document_of_each_group_stays(stages):
    groups = {r.doc_id: r.component_id for r in simhash_groups(stages["language"]).collect()}
    left = ids(stages["near_duplicates"])
    assert sorted(left) == sorted(set(groups.values())) and 10**9 not in left


def test_secrets_go_and_every_document_is_packed(stages):
    rows = stages["secrets"].collect()
    assert sorted(r.doc_id for r in rows) == sorted(ids(stages["near_duplicates"]))
    assert not any(find_secrets(r.text or "") for r in rows)
    assert all(r.n_chars == len(r.text) for r in rows if r.text is not None)
    assert set(ids(stages["packing"])) == {r.doc_id for r in rows}
