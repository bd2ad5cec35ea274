"""The ready-to-run jobs on a folder of small made-up tables, against plain Python versions."""

from __future__ import annotations

import hashlib
import math
import os
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from courier_scorecard.llm import jobs
from courier_scorecard.llm.manifest import folded_root, merkle_witnesses
from courier_scorecard.llm.nearest_vectors import nearest_vectors
from courier_scorecard.llm.personal_data import luhn

from .conftest import SCHEMA, passage

LOWER = {i: i + 32 for i in range(65, 91)}


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    """Documents with made-up contact data, odd characters, nulls and blanks; vectors with ties, copies and unusable ones."""
    at = str(tmp_path_factory.mktemp("tables"))
    odd = ["mail A.b@x-y.example.com or c@d.example, phone +1 (555) 555-0123, card 4111 1111 1111 1111", "from 10.0.0.255 and 10.0.0.256 to a@b.example",
           None, "", " ", "<|endoftext|> <s> tab\tnew\nline  two spaces", "Ünï 汉字 🙂🙂 ▁ mark", "汉字汉字", " x", "a" * 5000, passage(1, 900)]
    texts = odd + [passage(i, 20).capitalize() for i in range(5000)]
    rows = [(i * 3, t, ["en", None][i % 2], {1: "É", 2: None}.get(i % 20, "b"), len(t or "") if i % 7 else None, "x", "y") for i, t in enumerate(texts)]
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(f"{at}/documents.parquet")
    draw = np.random.default_rng(5)
    vectors = draw.normal(size=(600, 12)).round(1).tolist()
    vectors[40:80] = [vectors[40]] * 40
    vectors += [None, [], [0.0] * 12, [1.0, None] * 6, [math.nan] * 12, [math.inf] * 12, [5.0] * 3, [-0.0, 1.0] * 6, [0.0, 1.0] * 6]
    spark.createDataFrame([(i, v) for i, v in enumerate(vectors)], "vec_id long, embedding array<float>").write.parquet(f"{at}/embeddings.parquet")
    spark.createDataFrame([("q1", passage(11, 20)), ("q2", None)], "item_id string, text string").write.parquet(f"{at}/benchmark.parquet")
    spark.createDataFrame([(i * 3, i % 2, int(i % 10 == 0)) for i in range(0, 400)], "doc_id long, quality int, toxic int").write.parquet(f"{at}/labels.parquet")
    return at


@pytest.fixture(scope="module")
def documents(spark, folder) -> list:
    return spark.read.parquet(f"{folder}/documents.parquet").collect()


def test_every_job_returns_each_row_once(spark, folder, documents):
    ids = sorted(r.doc_id for r in documents)
    for job in (jobs.near_duplicates, jobs.personal_data, jobs.toxicity, jobs.source_mix, jobs.benchmark_leaks, jobs.text_probabilities,
                jobs.repeated_text, jobs.document_shards):
        assert sorted(r[0] for r in job(spark, folder).select("doc_id").collect()) == ids, job.__name__
    assert jobs.near_vectors(spark, folder).count() == 609
    assert jobs.line_duplicates(spark, folder).select("doc_id").distinct().count() == sum(bool(r.text) for r in documents)


def test_personal_data_counts_each_kind(spark, folder, documents):
    def numbers(text: str) -> tuple:
        def digits(m):
            return re.sub("[^0-9]", "", m[0])
        return (len(re.findall(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+", text)),
                sum(all(int(p) < 256 for p in m[0].split(".")) for m in re.finditer(r"[0-9]+(\.[0-9]+){3}", text)),
                sum(13 <= len(digits(m)) <= 19 and luhn(digits(m)) for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text)),
                sum(9 <= len(digits(m)) <= 15 for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text)))
    got = {r.doc_id: (r.n_email, r.n_ip, r.n_card, r.n_phone) for r in jobs.personal_data(spark, folder).collect()}
    assert got == {r.doc_id: numbers(r.text or "") for r in documents}
    assert got[0] == (2, 0, 1, 1) and got[3] == (1, 1, 0, 0)


def merkle_tree(digests: list[str]) -> tuple[str, list]:
    """The root and, for each leaf, its siblings before and after it on every level."""
    steps, nodes = [[] for _ in digests], [(d, [i]) for i, d in enumerate(digests)]
    while len(nodes) > 1:
        above = []
        for run in (nodes[a:a + 16] for a in range(0, len(nodes), 16)):
            for i, (_, below) in enumerate(run):
                for leaf in below:
                    steps[leaf].append(("".join(d for d, _ in run[:i]), "".join(d for d, _ in run[i + 1:])))
            above.append((sha256("".join(d for d, _ in run)), [x for _, below in run for x in below]))
        nodes = above
    return nodes[0][0], steps


def test_manifest_equals_a_tree_built_in_memory(spark, folder, documents):
    def leaf(r, text) -> str:
        return sha256("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (r.doc_id, r.source, r.lang, r.n_chars, text)))
    groups = defaultdict(list)
    for r in sorted(documents, key=lambda r: r.doc_id):
        groups[r.source].append(r)
    sources = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    trees = [merkle_tree([leaf(r, r.text) for r in groups[s]]) for s in sources]
    root, top = merkle_tree([subroot for subroot, _ in trees])
    want = {}
    for source, (subroot, steps), upper in zip(sources, trees, top):
        for r, lower in zip(groups[source], steps):
            folded = leaf(r, r.text.translate(LOWER) if r.text and zlib.crc32(str(r.doc_id).encode()) % 5 == 0 else r.text)
            for before, after in lower + upper:
                folded = sha256(before + folded + after)
            want[r.doc_id] = (leaf(r, r.text), subroot, root, sha256("".join(b + a for b, a in lower + upper)), folded, folded == root)
    got = {r[0]: tuple(r[1:]) for r in jobs.document_manifest(spark, folder).collect()}
    assert got == want and len({v[-1] for v in want.values()}) == 2


def test_manifest_of_odd_leaves(spark):
    rows = spark.createDataFrame([(None, 1, "a", 7), ("s", None, "b", 7), ("s", 2, "c", 7), ("s", 2, "c", 7)], "source string, doc_id long, leaf string, root int")
    found = merkle_witnesses(rows).withColumn("folded", folded_root(F.col("row.leaf"), F.col("witness"))).collect()
    assert len(found) == 4 and all(r.folded == r.root for r in found)
    assert {r.subroot for r in found} == {"a", sha256("bcc")} and found[0].root == sha256("a" + sha256("bcc"))
    assert merkle_witnesses(rows.where("leaf is null")).count() == 0


def test_token_alignment_equals_plain_python(spark, folder, documents):
    files = os.environ["TOKENIZER_DIR"]
    a = Tokenizer.from_file(f"{files}/byte_bpe_50k.json")
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=f"{files}/piece_bpe_32k.model")
    # Byte-level vocabularies write printable bytes as themselves and the others as characters from 256 on.
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    letters = {chr(x): x for x in plain} | {chr(256 + n): x for n, x in enumerate(x for x in range(256) if x not in plain)}

    def bytes_a(i: int) -> bytes:
        return bytes(letters[c] for c in a.id_to_token(i))

    def bytes_b(i: int) -> bytes:
        piece = b.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if b.is_byte(i) else piece.replace("▁", " ").encode()

    linked, found = Counter(), {}
    for r in documents:
        sides = [[(i, bytes_a(i)) for i in a.encode(" " + r.text, add_special_tokens=False).ids],
                 [(i, bytes_b(i)) for i in b.encode(r.text)]] if r.text else [[], []]
        if any(b"".join(x for _, x in side) != (" " + (r.text or "")).encode() for side in sides):
            sides = [[], []]
        ends = [np.cumsum([len(x) for _, x in side]).tolist() for side in sides]
        groups, start = [], [0, 0]
        for cut in sorted(set(ends[0]) & set(ends[1])):
            stop = [e.index(cut) + 1 for e in ends]
            groups.append([[i for i, _ in side[s:e]] for side, s, e in zip(sides, start, stop)])
            start = stop
        links = [(x, y) for xs, ys in groups for x in xs for y in ys]
        linked.update(set(links))
        found[r.doc_id] = len(sides[0]), len(sides[1]), groups, links
    most = defaultdict(int)
    for (x, _), n in linked.items():
        most[x] = max(most[x], n)
    want = {i: (n_a, n_b, len(groups), len(links), sum(linked[x] == most[x[0]] for x in links), sum(linked[x] for x in links),
                sha256(";".join("|".join(",".join(map(str, side)) for side in g) for g in groups)) if groups else "")
            for i, (n_a, n_b, groups, links) in found.items()}
    got = {r[0]: tuple(r[1:]) for r in jobs.token_alignment(spark, folder).collect()}
    assert got == want
    # Null, empty, and a text whose mark side B cannot give back.
    assert [got[i][0] for i in (6, 9, 18)] == [0, 0, 0] and got[15][0] > 0


def test_vector_neighbours_are_found_and_ranked(spark, folder):
    table = {r.vec_id: np.array(r.embedding, dtype=float) for r in spark.read.parquet(f"{folder}/embeddings.parquet").collect()
             if r.embedding and None not in r.embedding and np.isfinite(r.embedding).all() and any(r.embedding)}
    got = defaultdict(list)
    for r in jobs.vector_neighbours(spark, folder).orderBy("query_id", "rank").collect():
        assert r.score == pytest.approx(float((table[r.query_id] * table[r.vec_id]).sum()), abs=1e-12)
        got[r.query_id].append(r.vec_id)
        assert r["rank"] == len(got[r.query_id])
    hit = total = 0
    for query in (i for i in table if i % 20 == 0):
        scores = {i: (table[query] * v).sum() for i, v in table.items() if i != query and len(v) == len(table[query])}
        nearest = sorted(scores, key=lambda i: (-scores[i], i))[:20]
        assert len(got[query]) == len(nearest) and query not in got[query]
        assert got[query] == sorted(got[query], key=lambda i: (-scores[i], i))
        hit, total = hit + len(set(got[query]) & set(nearest)), total + len(nearest)
    assert hit / total >= 0.9
    few = spark.createDataFrame([(1, [1.0, 0.0]), (2, [0.0, 2.0]), (2, [0.0, 2.0]), (3, [-1.0, 0.0]), (None, [1.0, 1.0])], "vec_id long, embedding array<double>")
    assert sorted(tuple(r) for r in nearest_vectors(few, few).collect()) == [
        (1, 1, 2, 0.0), (1, 2, 3, -1.0), (2, 1, 1, 0.0), (2, 2, 3, 0.0), (3, 1, 2, 0.0), (3, 2, 1, -1.0)]
    assert nearest_vectors(few.limit(0), few).count() == 0 and nearest_vectors(few, few.limit(0)).count() == 0
