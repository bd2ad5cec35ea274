"""The operators against brute-force versions on small built rows."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from courier_scorecard.llm import components, line_duplicates, near_duplicates, repeated_text
from courier_scorecard.llm.components import Forest, connected_components
from courier_scorecard.llm.decontamination import find_benchmark_text
from courier_scorecard.llm.language_model import CLASSES, score_texts, train
from courier_scorecard.llm.line_duplicates import duplicate_lines_by_document, find_duplicate_lines, within
from courier_scorecard.llm.mixing import mix_sources
from courier_scorecard.llm.near_duplicates import drop_near_duplicates, near_duplicate_components
from courier_scorecard.llm.near_vectors import near_vector_components
from courier_scorecard.llm.personal_data import find_personal_data, luhn, strict_spans
from courier_scorecard.llm.repeated_text import find_repeated_text
from courier_scorecard.llm.sharding import shard_documents
from courier_scorecard.llm.storage import store
from courier_scorecard.llm.toxicity import fit_toxicity

from .conftest import passage

LOWER = {i: i + 32 for i in range(65, 91)}


def words(text: str | None, pattern: str = r"[^\x20\x09-\x0D]+") -> list[str]:
    return re.findall(pattern, (text or "").translate(LOWER))


def linked_sets(texts: list[list[str]]) -> tuple[list[set], list[int]]:
    """The shingle set of each text, and its group by comparing all pairs."""
    sets = [{tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set() for w in texts]
    group = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 75 * len(a | b):
                group = [group[j] if g == group[i] else g for g in group]
    return sets, group


def test_near_duplicates_in_a_crowd_of_similar_documents(spark):
    # 700 made-up documents share a template, about 70 % of any two; every seventh shares some more with the one before it.
    template, texts = passage(50, 166), []
    for i in range(700):
        own = passage(1000 + i, 36).split()
        texts.append(f"{template} {' '.join(texts[-1].split()[166:184] + own[18:] if i % 7 == 6 else own)}")
    _, group = linked_sets([words(t) for t in texts])
    assert len(set(group)) == 600
    got = near_duplicate_components(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    want = {g: min(i for i in range(700) if group[i] == g) for g in set(group)}
    assert {r["id"]: r["component_id"] for r in got.collect()} == {i: want[g] for i, g in enumerate(group)}


def test_near_duplicates_compare_few_pairs_of_a_large_group(spark, monkeypatch):
    # 1,000 made-up near copies of one text, each with one to five words changed.
    draw, base, texts = random.Random(8), passage(60, 150).split(), []
    for i in range(1000):
        changed = list(base)
        for _ in range(draw.choice([1, 2, 3, 3, 4, 5])):
            changed[draw.randrange(150)] = f"other{draw.randrange(3000)}"
        texts.append(" ".join(changed))
    pairs = []

    def counted(df, name):
        table = store(df, name)
        pairs.append(table.count() if name == "pairs" else 0)
        return table

    monkeypatch.setattr(near_duplicates, "store", counted)
    got = near_duplicate_components(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    _, group = linked_sets([words(t) for t in texts])
    want = {g: group.index(g) for g in set(group)}
    assert {r["id"]: r["component_id"] for r in got} == {i: want[g] for i, g in enumerate(group)}
    assert sum(pairs) < 30 * len(texts)


def test_components_deal_links_out_once_a_round(spark, monkeypatch):
    draw = random.Random(5)
    path = draw.sample(range(1000), 300)
    links = [*zip(path, path[1:]), *(draw.sample(range(1000, 3000), 2) for _ in range(900))]
    forest = Forest()
    for a, b in links:
        forest.join(a, b)
    table = spark.createDataFrame([*links, (3000, 3000), (None, 3001)], "a long, b long").repartition(20)
    settings = {"spark.sql.shuffle.partitions": "40", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {k: spark.conf.get(k) for k in settings}
    sc = spark.sparkContext
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        sc.setJobGroup("components", "components of made-up links")
        got = connected_components(table).collect()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
        for k, v in before.items():
            spark.conf.set(k, v)
    expected = sorted((x, forest.root(x)) for x in forest.parent)
    assert sorted(map(tuple, got)) == expected
    status = sc.statusTracker()
    stages = {s for job in status.getJobIdsForGroup("components") for s in status.getJobInfo(job).stageIds}
    tasks = sum(info.numCompletedTasks for s in stages if (info := status.getStageInfo(s)))
    assert tasks < 1500

    monkeypatch.setattr(components, "BROADCAST_ROW_LIMIT", 0)
    assert sorted(map(tuple, connected_components(table).collect())) == expected


def test_near_duplicates_equal_all_pairs(docs, nothing):
    rows = [(r["doc_id"], words(r["text"])) for r in docs.collect()]
    sets, group = linked_sets([w for _, w in rows])
    want = sorted((str(rows[i][0]), len(s), str(min((rows[j][0] for j in range(len(rows)) if group[j] == group[i] and rows[j][0] is not None),
                                                    default=None))) for i, s in enumerate(sets))
    got = near_duplicate_components(docs).collect()
    assert sorted((str(r["id"]), r["n_shingles"], str(r["component_id"])) for r in got) == want
    groups = len({g for g, s in zip(group, sets) if s})
    left = drop_near_duplicates(docs)
    assert left.columns == docs.columns and left.count() == groups + sum(not s for s in sets)
    assert near_duplicate_components(nothing).count() == 0


def test_strict_personal_data_equals_plain_patterns():
    kinds = [r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
             r"[0-9]([\x20-]?[0-9])+", r"\+[0-9][\x20().0-9-]+[0-9]"]
    draw = random.Random(1)
    for _ in range(20_000):
        text = "".join(draw.choice("1234567890..  --+()@@ab.") for _ in range(draw.randrange(40)))
        want = []
        for kind, pattern in enumerate(kinds):
            for m in re.finditer(pattern, text):
                digits = re.sub("[^0-9]", "", m[0])
                if (kind == 0 or kind == 1 and all(int(p) <= 255 for p in m[0].split("."))
                        or kind == 2 and 13 <= len(digits) <= 19 and luhn(digits) or kind == 3 and 9 <= len(digits) <= 15):
                    want.append((kind, *m.span()))
        assert sorted(strict_spans(text)[0]) == want


def test_personal_data_adds_spans_and_keeps_strict_ones(spark, docs, nothing):
    # Made-up contact data; the second phone number runs into a card number.
    text = spark.createDataFrame([(i, f"phone +1 (555) 555-01{i:02d} or +1 (555) 555-02{i:02d} 4111111111111111 mail a{i}@b.example.com")
                                  for i in range(20)], "doc_id long, text string")
    for r in find_personal_data(text).collect():
        assert set(r["base"]) <= set(r["spans"])
        assert [s["kind"] for s in r["base"]] == [0, 3]
    assert find_personal_data(docs).count() == docs.count() and find_personal_data(nothing).count() == 0


def test_personal_data_learns_the_form_of_spans(spark):
    # Made-up numbers. The last two texts end in other digits, so no strict pattern takes their phone numbers;
    # only the first of them is written like the phone numbers of the other texts.
    texts = [f"{passage(i, 5)} +1 (555) 555-01{i:02d} {passage(i, 3)}" for i in range(60)]
    texts += [f"{passage(i, 5)} (55) 55-0{i:02d}-41 {passage(i, 3)}" for i in range(60)]
    texts += ["amber birch +1 (555) 555-0199 10.20.30.40 cedar", "amber birch (55) 55-099-41 10.20.30.40 cedar"]
    rows = find_personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    added = {r["id"]: [texts[r["id"]][s["start"]:s["end"]] for s in r["spans"] if s not in r["base"]] for r in rows}
    assert {i: found for i, found in added.items() if found} == {120: ["+1 (555) 555-0199"]}


def test_benchmark_text_equals_window_lookup(spark, docs, nothing):
    alphabet = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
    items = [("i1", passage(2, 40)), ("i2", "ONE, two"), ("i3", None), ("i1", passage(2, 40)), ("i4", passage(99, 12)), (None, "Ünï çödé")]
    windows: dict = {}
    for item, text in items:
        w = words(text, alphabet)
        for i in range(max(1, len(w) - 9)) if w else ():
            windows.setdefault(tuple(w[i:i + 10]), set()).add(item)
    want = []
    for r in docs.collect():
        w, hit, found = words(r["text"], alphabet), set(), set()
        for n in {len(k) for k in windows}:
            for i in range(len(w) - n + 1):
                if (k := tuple(w[i:i + n])) in windows:
                    hit.update(range(i, i + n))
                    found |= windows[k] - {None}
        want.append((str(r["doc_id"]), len(w), sorted(hit), sorted(found)))
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    got = find_benchmark_text(docs, benchmark).select("doc.doc_id", "n_words", "covered", "items").collect()
    assert sorted((str(r[0]), r[1], r[2], r[3]) for r in got) == sorted(want)
    assert find_benchmark_text(docs, benchmark.limit(0)).where(F.size("covered") > 0).count() == 0
    assert find_benchmark_text(nothing, benchmark).count() == 0


@pytest.mark.parametrize("part_rows", [repeated_text.PART_ROWS, 2])
def test_repeated_text_equals_every_window(docs, nothing, monkeypatch, part_rows):
    monkeypatch.setattr(repeated_text, "PART_ROWS", part_rows)
    monkeypatch.setattr(repeated_text, "SAMPLE", 1.0)
    seen, want = set(), []
    rows = [r for r in docs.collect()]
    for r in sorted(rows, key=lambda r: -1 if r["doc_id"] is None else r["doc_id"]):
        data = (r["text"] or "").encode()
        gone = bytearray(len(data))
        for i in range(len(data) - 99):
            if data[i:i + 100] in seen:
                gone[i:i + 100] = b"\1" * 100
            seen.add(data[i:i + 100])
        want.append((str(r["doc_id"]), sum(gone), hashlib.sha256(bytes(c for c, g in zip(data, gone) if not g)).hexdigest()))
    got = find_repeated_text(docs).collect()
    assert sorted((str(r["id"]), sum(s["end"] - s["start"] for s in r["removed"]), r["kept_sha256"]) for r in got) == sorted(want)
    assert find_repeated_text(nothing).count() == 0


def test_base_probabilities_equal_counts(docs, nothing):
    held = F.col("doc_id") % 5 == 1
    rows = [(r["doc_id"], [*words(r["text"]), None]) for r in docs.collect()]
    counts = Counter(w for i, text in rows if i is None or i % 5 != 1 for w in text)
    total, distinct = sum(counts.values()), len(counts)
    want = sorted((str(i), len(t), sum(w in counts for w in t),
                   round(sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (distinct + 1))) for w in t), 4)) for i, t in rows)
    got = score_texts(docs, held).collect()
    assert sorted((str(r["id"]), r["n_tokens"], r["n_known"], round(r["base_score"], 4)) for r in got) == want
    assert all(math.isfinite(r["score"]) for r in got)
    assert score_texts(nothing, held).count() == 0


def test_rare_contexts_are_learned_beside_very_common_ones():
    counts = {((i * CLASSES + j) * CLASSES) + (i + j) % 20: 10 ** 8 for i in range(20) for j in range(20)}
    rare = [((50 + i) * CLASSES + 50 + i) * CLASSES + 90 + i for i in range(10)]
    counts |= dict.fromkeys(rare, 1000)
    contexts = np.array(sorted(counts))
    overall = 1000 / sum(counts.values())  # of each class that ends a rare context
    assert train(contexts, np.array([counts[c] for c in contexts.tolist()]))[rare].min() > math.log10(100 * overall)


def test_near_vectors_equal_all_pairs(spark):
    draw = np.random.default_rng(2)
    x = draw.normal(size=(60, 16))
    x = np.concatenate([x, x[:20] + draw.normal(scale=0.2, size=(20, 16)), x[:5], x[:3] * 2])
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(900, None), (901, []), (902, [0.0] * 16), (903, [float("nan")] * 16), (904, [None] * 16)]
    unit = x / np.linalg.norm(x, axis=1)[:, None]
    links = (unit @ unit.T >= 0.9).sum(axis=1) - 1
    got = {r["id"]: r for r in near_vector_components(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    assert [got[i]["n_links"] for i in range(len(x))] == links.tolist()
    assert all(got[i]["n_links"] == 0 and got[i]["kept"] for i in range(900, 905))


def test_mix_reaches_targets_and_repeats(spark, docs, nothing):
    many = spark.createDataFrame([(i, "w " * (i % 7 + 1), "abc"[i % 3] if i % 10 else None) for i in range(3000)],
                                 "doc_id long, text string, source string")
    mixed = mix_sources(many).select("doc.doc_id", "doc.source", "size", "target", "times")
    for r in mixed.groupBy("source").agg(F.first("target").alias("target"), F.sum(F.col("size") * F.col("times")).alias("taken")).collect():
        assert abs(r["taken"] - r["target"]) <= 15
    assert sorted(map(str, mixed.collect())) == sorted(map(str, mixed.collect()))
    assert mix_sources(docs).count() == docs.count() and mix_sources(nothing).count() == 0


def test_shards_have_gapless_slots_and_only_grow(docs, nothing):
    rows = shard_documents(docs, 8).collect()
    for shard in {r["shard"] for r in rows}:
        slots = sorted(r["slot"] for r in rows if r["shard"] == shard)
        assert slots == list(range(len(slots)))
    assert all(r["grown_shard"] in (r["shard"], 8) for r in rows) and len(rows) == docs.count()
    assert shard_documents(nothing, 8).count() == 0


def test_toxicity_finds_unseen_insults(spark, nothing):
    # Made-up texts; the toxic half carries two of six invented insults.
    draw = random.Random(4)
    insults = "snarlwit gloomhead dungbeard rotface mudbrain slugheart".split()
    rows = [(i, passage(i, 60) + (" you " + " ".join(draw.sample(insults, 2)) if i % 2 else ""), i % 2) for i in range(600)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = fit_toxicity(table, table.where("doc_id < 400").select("doc_id", "toxic"))
    scored = model.score(table.where("doc_id >= 400")).select("doc.toxic", "score").collect()
    assert sum((r["score"] >= 0.5) == r["toxic"] for r in scored) >= 190
    assert all(0 <= r["score"] <= 1 for r in scored) and model.score(nothing).count() == 0


def distance(a: bytes, b: bytes) -> int:
    """Edit distance by the full table."""
    row = list(range(len(b) + 1))
    for i, x in enumerate(a):
        new = [i + 1]
        for j, y in enumerate(b):
            new.append(min(row[j] + (x != y), row[j + 1] + 1, new[-1] + 1))
        row = new
    return row[-1]


@pytest.mark.parametrize("block", [line_duplicates.BLOCK, 2])
def test_line_classes_equal_all_pairs(spark, nothing, monkeypatch, block):
    monkeypatch.setattr(line_duplicates, "BLOCK", block)
    draw = random.Random(5)
    lines = [passage(i, 5) for i in range(12)]
    for line in lines[:12]:
        for _ in range(4):
            for _ in range(draw.randrange(1, 4)):
                at = draw.randrange(len(line))
                line = line[:at] + draw.choice(["", "é", "xy"]) + line[at + 1:]
            lines.append(line)
    lines += ["short line", "short lime"]
    table = spark.createDataFrame([(i, f"{line}\n\n{lines[0]}") for i, line in enumerate(lines)] + [(None, None)], "doc_id long, text string")
    kinds = sorted(set(lines))
    group = {k: i for i, k in enumerate(kinds)}
    for a in kinds:
        for b in kinds:
            x, y = a.encode(), b.encode()
            assert within(x, y, 2) == (distance(x, y) <= 2)
            if min(len(x), len(y)) >= 24 and distance(x, y) <= 2 and group[a] != group[b]:
                old, new = group[a], group[b]
                group = {k: new if g == old else g for k, g in group.items()}
    got = find_duplicate_lines(table).collect()
    classes: dict = {}
    for r in got:
        classes.setdefault(r["class_id"], set()).add(r["line"])
    assert sorted(map(sorted, classes.values())) == sorted(sorted(k for k in kinds if group[k] == g) for g in set(group.values()))
    assert sum(r["kept"] for r in got) == len(classes) and find_duplicate_lines(nothing).count() == 0


def test_shared_segments_are_found_across_batches():
    draw = random.Random(3)
    rows = sorted({(draw.randrange(40), draw.random() < 0.6, draw.randrange(9)) for _ in range(90)}, key=lambda r: (r[0], not r[1], r[2]))
    groups = Counter(key for key, _, _ in rows)
    want = [(key, node, own) for key, own, node in rows if groups[key] > 1 and any(k == key and o for k, o, _ in rows)]
    rows = [r for r in rows for _ in range(draw.randrange(1, 4))]
    for step in (1, 2, 7, len(rows)):
        batches = (pa.RecordBatch.from_pylist([{"key": k, "node": n, "own": o} for k, o, n in rows[i:i + step]]) for i in range(0, len(rows), step))
        assert [tuple(r.values()) for found in line_duplicates._met(batches) for r in found.to_pylist()] == want


def test_lines_without_shared_segments_are_not_stored_as_text(spark, monkeypatch):
    stored, store = [], line_duplicates.store
    monkeypatch.setattr(line_duplicates, "store", lambda df, name: stored.append(store(df, name)) or stored[-1])
    lines = [passage(i, 6) for i in range(20)]
    docs = spark.createDataFrame([*enumerate(lines), (20, lines[0] + "s")], "doc_id long, text string")
    assert duplicate_lines_by_document(docs).count() == 21
    assert {r["line"] for df in stored if "line" in df.columns for r in df.collect()} == {lines[0], lines[0] + "s"}


def test_every_document_with_a_duplicate_line_is_listed(spark, nothing):
    line, near, other = passage(1, 6), passage(1, 6) + "s", passage(2, 6)
    texts = [(4, f"{line}\n{line}\n{other}"), (2, line), (3, near), (None, line), (5, None)]
    got = duplicate_lines_by_document(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    digest = {hashlib.sha256(x.encode()).hexdigest(): x for x in (line, near, other)}
    assert {(r["id"], digest[r["line_sha256"]], r["times"], r["copies"], r["kept"]) for r in got} == {
        (4, line, 2, 4, False), (4, other, 1, 1, True), (2, line, 1, 4, True), (3, near, 1, 1, False), (None, line, 1, 4, False)}
    assert len(got) == 5 and len({r["class_id"] for r in got}) == 2
    assert duplicate_lines_by_document(nothing).count() == 0


def test_text_around_a_common_anchor_is_spread(spark, tmp_path, monkeypatch):
    """A passage that every document holds never brings all of them into one group."""
    monkeypatch.setattr(repeated_text, "SAMPLE", 1.0)
    monkeypatch.setattr(repeated_text, "PART_ROWS", 100)
    shared = passage(1, 40)
    path = str(tmp_path / "table")
    spark.createDataFrame([(i, f"{passage(i + 10, 30)} {shared}") for i in range(400)], "doc_id long, text string").repartition(8).write.parquet(path)
    spread = spark.sparkContext.accumulator(0)
    compare = repeated_text._compare

    def repeats(batches, firsts=False):
        for batch in batches:
            groups = Counter(zip(batch["anchor"].to_pylist(), batch["part"].to_pylist()))
            spread.add(sum(n > 200 for n in groups.values()))
            yield compare(pa.Table.from_batches([batch]), firsts)

    monkeypatch.setattr(repeated_text, "_repeats", repeats)
    rows = find_repeated_text(spark.read.parquet(path)).collect()
    assert sum(not r["removed"] for r in rows) == 1 and min(r["id"] for r in rows if not r["removed"]) == 0
    assert spread.value == 0
