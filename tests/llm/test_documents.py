"""The corpus operators on small documents made up for these tests, odd rows included."""

import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from corpus_pipeline import keep_one_of_each_group
from studgrid.llm import near_duplicates as near_copies
from studgrid.llm.language_model import score_texts
from studgrid.llm.mixture import Mixture
from studgrid.llm.near_duplicates import near_duplicates
from studgrid.llm.passages import find_passages, words_hit
from studgrid.llm.private_data import replace_private_data
from studgrid.llm.quality import OrdinalModel, classify_quality
from studgrid.llm.repeated_passages import repeated_passages
from studgrid.llm.rules import STATISTICS, count_ratios, filter_by_rules
from studgrid.llm.toxicity import score_toxicity
from studgrid.llm.url_lists import judge_captures

SCHEMA = "doc_id long, text string, source string, score string, hits string"
WORDS = "river stone cloud amber north quiet garden winter paper lantern copper meadow silver harbor candle forest".split()


def prose(seed, n):
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + rng.choice(["", "s", "ly", "ing"]) for _ in range(n))


def frame(spark, texts, first=0, schema=SCHEMA):
    """Documents with columns whose names clash with those that operators add."""
    return spark.createDataFrame([(i, t, None if i % 5 == 4 else f"s{i % 3}", "x", "y") for i, t in enumerate(texts, first)], schema)


ODD = [None, "", " \n\t ", "one", prose(1, 60), prose(1, 60), "Über straße 東京 " * 12, "x" * 50_000, prose(2, 3000)]


def test_near_duplicates_match_all_pairs(spark):
    texts = list(ODD)
    for g in range(6):
        base = prose(100 + g, 120).split()
        for c in range(8):
            rng, own = random.Random(g * 10 + c), list(base)
            for _ in range(rng.randrange(5)):
                own[rng.randrange(len(own))] = f"changed{rng.random()}"
            texts.append(" ".join(own))
    sets = {}
    for i, t in enumerate(texts):
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        sets[i] = {tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    group = {i: i for i in sets}
    for _ in sets:
        for i in sets:
            for j in sets:
                both = len(sets[i] & sets[j])
                if both and 100 * both >= 75 * len(sets[i] | sets[j]):
                    group[i] = group[j] = min(group[i], group[j])
    docs = frame(spark, texts)
    rows = near_duplicates(docs.unionByName(docs.limit(3)).unionByName(frame(spark, ["no id"]).withColumn(
        "doc_id", F.lit(None).cast("long")))).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in rows if r.doc_id is not None} == {
        i: (len(sets[i]), group[i], group[i] == i) for i in sets}
    assert [r.kept for r in rows if r.doc_id is None] == [True]


def all_pairs_groups(texts):
    """The smallest number that links of 75 % reach from each text."""
    sets = [{tuple(w[k:k + 5]) for k in range(len(w) - 4)} for w in map(str.split, texts)]
    group = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if group[i] != group[j] and 100 * len(a & b) >= 75 * len(a | b):
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    return group


def changed(words, seed, share):
    rng = random.Random(seed)
    return [f"changed{rng.random()}" if rng.random() < share else w for w in words]


def test_copies_near_the_original_only_stay_in_its_group(spark):
    """Also those that are linked to few other copies only."""
    base = prose(3, 300).split()
    texts = [" ".join(changed(base, c, 0.026 if c else 0)) for c in range(1000)]
    docs, true = frame(spark, texts).repartition(8), dict(enumerate(all_pairs_groups(texts)))
    assert {r.doc_id: r.component_id for r in near_duplicates(docs, exhaustive=True).collect()} == true
    assert {r.doc_id: r.component_id for r in near_duplicates(docs).collect()} == true


def test_blocks_of_large_groups_meet(spark, monkeypatch):
    """Buckets and families of several blocks give the same groups."""
    monkeypatch.setattr(near_copies, "BUCKET_BLOCK", 16)
    monkeypatch.setattr(near_copies, "FAMILY_BLOCK", 3000)
    base = prose(4, 200).split()
    texts = [" ".join(changed(base, c, 0.026 if c else 0)) for c in range(120)]
    found = {r.doc_id: r.component_id for r in near_duplicates(frame(spark, texts)).collect()}
    assert found == dict(enumerate(all_pairs_groups(texts)))


def test_pipeline_keeps_one_of_each_group(spark):
    """Copies that are close to few others of their group go as well."""
    base = prose(5, 300).split()
    texts = [" ".join(changed(base, c, 0.026 if c else 0)) for c in range(400)]
    kept = keep_one_of_each_group(spark, frame(spark, texts).repartition(8), "").collect()
    assert {r.doc_id for r in kept} == set(all_pairs_groups(texts))


@pytest.mark.parametrize("exhaustive, least", [(False, 0.98), (True, 0.999)])
def test_groups_without_an_original_lose_few_links(spark, exhaustive, least):
    """Chains and trees of edits: each text changes an earlier one, so most members of a group are unlike."""
    texts = []
    for g in range(8):
        made, rng = [prose(50 + g, 250).split()], random.Random(g)
        for c in range(90):
            made.append(changed(made[-1 if g % 2 else rng.randrange(len(made))], 1000 * g + c, 0.024))
        texts += [" ".join(words) for words in made]
    order = random.Random(1).sample(range(len(texts)), len(texts))
    texts = [texts[i] for i in order]
    true = all_pairs_groups(texts)
    found = {r.doc_id: r.component_id for r in near_duplicates(frame(spark, texts).repartition(8), exhaustive=exhaustive).collect()}
    together = [(i, t) for i, t in enumerate(true) if i != t]
    assert len(together) > 300
    assert sum(found[i] == found[t] for i, t in together) >= least * len(together)
    assert all(true[i] == true[c] for i, c in found.items())


def test_passages_match_a_plain_search(spark):
    items = [("a", prose(5, 30)), ("b", "Short Item"), ("c", None), (None, prose(6, 20)), ("d", ""), ("a", prose(5, 30))]
    inside = items[0][1].upper().split()
    texts = [*ODD, "before " + ", ".join(inside[3:20]) + " after", " ".join(inside[:9]), "a short-item here", prose(6, 20)]
    table = spark.createDataFrame(items, "item_id string, text string")
    word = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
    lower = lambda t: re.findall(word, re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    wanted = {}
    for i, t in enumerate(texts):
        words, hit, named = lower(t), set(), set()
        for key, item in items:
            own = lower(item) if key else []
            n = min(10, len(own))
            windows = {tuple(own[k:k + n]) for k in range(len(own) - n + 1)} if own else set()
            for k in range(len(words) - n + 1):
                if tuple(words[k:k + n]) in windows:
                    hit |= set(range(k, k + n))
                    named.add(key)
        wanted[i] = (len(words), len(hit), named)
    for block_words in (200_000, 1):
        rows = find_passages(frame(spark, texts), table, block_words=block_words).withColumn("n", words_hit()).collect()
        assert {r.doc_id: (r.n_words, r.n, {h["item"] for h in r.hits}) for r in rows} == wanted
    assert sum(bool(v[1]) for v in wanted.values()) == 2


def test_language_model_base_is_exact_and_segments_agree(spark):
    texts = [*ODD, *(prose(i, 80) for i in range(20, 50))]
    docs, training = frame(spark, texts), F.col("doc_id") % 4 != 0
    rows = {r.doc_id: r for r in score_texts(docs, training).collect()}
    tokens = lambda t: re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")) + [None]
    counts = Counter(w for i, t in enumerate(texts) if i % 4 for w in tokens(t))
    total, distinct = sum(counts.values()), len(counts)
    for i, t in enumerate(texts):
        own = tokens(t)
        assert (rows[i].n_tokens, rows[i].n_known, rows[i].train_tokens) == (len(own), sum(w in counts for w in own), total)
        assert rows[i].base_score == pytest.approx(sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (distinct + 1))) for w in own))
        assert rows[i].score <= 0
    clashing = docs.withColumn("_gain", F.lit("own")).withColumn("_levels", F.lit(1))
    in_parts = score_texts(clashing, training, segment_bytes=3000).collect()
    assert {(r._gain, r._levels) for r in in_parts} == {("own", 1)}
    parts = {r.doc_id: r.score for r in in_parts}
    assert parts == pytest.approx({i: r.score for i, r in rows.items()})


def test_language_model_stores_texts_once(spark):
    """However many segments the texts take, they and what the model knows of them are written once."""
    from pathlib import Path

    from studgrid.session import local_path, shared_root

    folder = Path(local_path(shared_root(spark)))
    before = set(folder.iterdir())
    score_texts(frame(spark, [prose(i, 80) for i in range(60)]), F.lit(True), segment_bytes=3000).collect()
    assert len(set(folder.iterdir()) - before) == 2


def test_word_probabilities_add_up_to_at_most_one():
    import numpy as np

    from studgrid.llm.language_model import _log_probabilities, levels_of

    rng = np.random.default_rng(5)
    for spread in (1.1, 1.5, 3.0):
        pairs = rng.zipf(spread, (40, 40)).clip(0, 10**6) * (rng.random((40, 40)) < 0.3)
        after, before = pairs.sum(0), pairs.sum(1)
        seen = after > 0
        totals = {"tokens": int(after.sum()), "n_words": int(seen.sum()), "discount": 0.7}
        for i in range(40):
            levels = lambda counts: levels_of(np.append(counts[seen], 0))
            logs = _log_probabilities(levels(after), levels(pairs[i]), np.full(seen.sum() + 1, levels_of(before[i:i + 1])[0]), totals, 100.0)
            assert 0.3 < (10**logs).sum() <= 1 + 1e-9


def test_repeated_passages_are_found_and_others_left_alone(spark):
    passage = prose(7, 80).split()
    fuzzy = [w if i % 19 else "other" for i, w in enumerate(passage)]
    texts = [*ODD, *("%s %s %s" % (prose(60 + i, 50), " ".join(p), prose(90 + i, 50)) for i, p in enumerate([passage, fuzzy, passage])),
             *(prose(i, 200) for i in range(200, 230))]
    found = repeated_passages(frame(spark, texts)).collect()
    first = len(ODD)
    assert {r.doc_id for r in found} == {5, first + 1, first + 2}
    for r in found:
        if r.doc_id > 5:
            assert r.first_id >= first and abs(r.start - 50) <= 12 and abs(r.stop - 130) <= 12 and r.matched > 55


def test_private_values_get_distinct_consistent_surrogates(spark):
    # Invented addresses, numbers and names.
    texts = ["write to Ann.Lee7@shop.example, ann.lee7@SHOP.example or call +1 (415) 555-0100.",
             "same: ann.lee7@shop.example; other: bob3@shop.example; host 10.20.30.40; card 4111 1111 1111 1111",
             "Mr. John Smith met Mrs. Anna Smith", None, "", "version 3.2 of 2024 cost 100", 'key = "' + "ab12" * 10 + '"']
    rows = {r.doc_id: r for r in replace_private_data(frame(spark, texts), "secret").collect()}
    assert [rows[i].n_replaced for i in range(7)] == [3, 4, 2, 0, 0, 0, 1]
    assert rows[3].text is None and rows[4].text == "" and rows[5].text == texts[5]
    mail = lambda t: re.findall(r"\S+@[\w.]+\w", t)
    assert len(set(mail(rows[0].text) + mail(rows[1].text)[:1])) == 1 and len(set(mail(rows[1].text))) == 2
    assert re.search(r"call \+1 \(\d{3}\) \d{3}-\d{4}\.$", rows[0].text)
    assert re.search(r"card 4\d{3} \d{4} \d{4} \d{4}$", rows[1].text)
    title = re.fullmatch(r"Mr\. (\w+no) (\w+) met Mrs\. (\w+na) (\w+)", rows[2].text)
    assert title and title[2] == title[4] != "Smith"
    assert not any(v in " ".join(r.text or "" for r in rows.values()) for v in ("Lee7", "0100", "John", "ab12", "10.20.30"))
    # Many short addresses in a small space: none may share a surrogate.
    many = [f"{a}{i}@h.example" for i in range(10) for a in "abcdefghijklmnopqrst"]
    made = [w for r in replace_private_data(frame(spark, [" ".join(many)]), "k").collect() for w in r.text.split(" ")]
    assert len(set(made)) == len(many) and not set(made) & set(many)


def test_mixture_keeps_targets_and_texts(spark):
    texts = [*ODD, *(prose(i, 40 + i) for i in range(150))]
    docs = frame(spark, texts).unionByName(frame(spark, texts[9:12], 9))
    mixed = Mixture(docs, [5.0, 2.0, 1.0], block_words=16)
    rows = mixed.taken().collect()
    assert len(rows) == len(texts) + 3 and all(0 <= r.taken <= 2 * r.size for r in rows)
    totals, targets = Counter(), {}
    for r in rows:
        totals[r.source_size] += r.taken
        targets[r.source_size] = r.target
    assert all(abs(totals[s] - t) <= 48 for s, t in targets.items())
    assert sum(targets.values()) == pytest.approx(1.5 * sum(r.size for r in rows))
    blocks = mixed.blocks().collect()
    assert sorted(b.slot for b in blocks) == list(range(len(blocks)))
    assert all(len(b.text.split()) == b.n_words <= 16 for b in blocks)
    assert sum(b.n_words for b in blocks) == sum(totals.values())
    # Many small shards: every slot is filled once, and no source is bound to some of them.
    small = Mixture(docs, [5.0, 2.0, 1.0], block_words=16, shard_slots=100)
    shards = {}
    for b in small.blocks().collect():
        shards.setdefault(b.shard, []).append((b.slot, b.source))
    assert len(shards) == -(-len(blocks) // 100) and all(sorted(n for n, _ in s) == list(range(len(s))) for s in shards.values())
    assert sum(map(len, shards.values())) == len(blocks) and all(50 < len(s) < 150 for s in shards.values())
    assert all(len({source for _, source in s}) == len(targets) for s in shards.values())


def test_ordinal_model_orders_four_grades():
    import numpy as np

    rng = np.random.default_rng(3)
    x = rng.normal(size=(1500, 6)).astype(np.float32)
    hidden = x @ np.array([2, -1, 0.5, 0, 0, 1.0]) + rng.logistic(size=1500) * 0.3
    grade = np.digitize(hidden, [-2, 0, 2])
    model = OrdinalModel.fit(x[:1000], grade[:1000])
    tail = model.at_least(x[1000:])
    assert (np.diff(model.cuts) > 0).all() and (np.diff(tail, axis=1) <= 1e-9).all()
    assert np.mean((tail > 0.5).sum(1) - 1 == grade[1000:]) > 0.8


def test_quality_and_rules_reject_junk_only(spark):
    good = [prose(i, 90).capitalize() + "." for i in range(160)]
    bad = [" ".join(w + "$$$" for w in prose(i, 90).split()) for i in range(40)]
    texts = [*good, *bad, *ODD]
    labels = spark.createDataFrame([(i, int(i < 160), None if i == 3 else 0) for i in range(0, 200, 2)], "doc_id long, quality int, toxic int")
    docs = frame(spark, texts)
    judged = {r.doc_id: r.accepted for r in classify_quality(docs, labels).collect()}
    assert len(judged) == len(texts) and all(judged[i] == (i < 160) for i in range(200))
    ruled = {r.doc_id: r for r in filter_by_rules(docs, labels).collect()}
    assert len(ruled) == len(texts) and all(ruled[i].kept == (i < 160) for i in range(200))
    assert ruled[200].n_words == 0 and not ruled[200].kept
    assert all(r.accepted for r in classify_quality(docs, labels.limit(0)).collect())


def test_rules_learn_from_every_document(spark):
    """The forest and its threshold see each document and each label, however many there are."""
    rows = spark.range(7000).select((F.col("id") % 3).cast("int").alias("_label"), *(F.lit(30).cast("long").alias(c) for c in STATISTICS))
    rows = rows.withColumn("_label", F.when(F.col("_label") < 2, F.col("_label")))
    assert [(r.n, r.good, r.bad) for r in count_ratios(rows).collect()] == [(7000, 2333, 2334)]


def test_toxicity_is_learned_from_votes(spark):
    # "blurg" and "zonk" stand for insults that no list holds.
    rng = random.Random(5)
    rare = lambda: " ".join("".join(rng.choices("abcdefghiklmnoprstuvw", k=6)) for _ in range(60))
    texts = [prose(i, 60) + " " + rare() + (f" {rng.choice(['blurg', 'zonk', 'idiot'])} " + prose(i + 500, 20) if i % 4 == 0 else "") for i in range(240)]
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(240)], "doc_id long, toxic int")
    rows = score_toxicity(frame(spark, [*texts, *ODD]), labels, F.col("doc_id") % 5 != 0).collect()
    held = [r for r in rows if r.doc_id < 240 and r.doc_id % 5 == 0]
    assert len(rows) == len(texts) + len(ODD) and all(0 <= r.score <= 1 for r in rows)
    assert sum(r.predicted == (r.doc_id % 4 == 0) for r in held) >= 0.95 * len(held)
    plain = score_toxicity(frame(spark, texts), labels.limit(0), F.lit(True)).collect()
    assert len(plain) == 240


def test_captures_are_judged_by_the_lists_of_their_day(spark):
    entries = spark.createDataFrame([
        ("spam", "bad.example", "2024-01-10", True), ("spam", "Bad.example.", "2024-02-10", False),
        ("ads", "ads.bad.example", "2024-02-01", True), ("ads", "ads.bad.example", "2024-02-01", False), (None, None, None, None),
    ], "list_name string, domain string, day string, listed boolean").withColumn("day", F.to_date("day"))
    captures = spark.createDataFrame([
        (1, "http://www.BAD.example:80/x", "2024-01-09 23:59:59", "a"), (2, "http://www.bad.example/x", "2024-01-10 00:00:00", "a"),
        (3, "https://u@ads.bad.example/", "2024-02-09 10:00:00", "a"), (4, "https://ads.bad.example", "2024-02-10 10:00:00", "a"),
        (5, "http://notbad.example/", "2024-01-20 00:00:00", "a"), (6, None, "2024-01-20 00:00:00", "a"), (7, "http://bad.example/", None, "a"),
        (7, "http://bad.example/", None, "a"), (8, "no url", "2024-01-20 00:00:00", "a"),
    ], "id int, url string, fetched_at string, host string").withColumn("fetched_at", F.to_timestamp("fetched_at"))
    rows = judge_captures(captures, entries).collect()
    assert Counter((r.id, tuple(r.list_names), r.listed) for r in rows) == Counter([
        (1, (), False), (2, ("spam",), True), (3, ("ads", "spam"), True), (4, ("ads",), True), (5, (), False), (6, (), False),
        (7, (), False), (7, (), False), (8, (), False)])


def test_empty_tables_give_empty_results(spark):
    docs = frame(spark, ["x"]).limit(0)
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    items = spark.createDataFrame([], "item_id long, text string")
    for result in (near_duplicates(docs), find_passages(docs, items), score_texts(docs, F.lit(True)), repeated_passages(docs),
                   replace_private_data(docs, "k"), Mixture(docs, [1.0]).taken(), Mixture(docs, [1.0]).blocks(),
                   classify_quality(docs, labels), filter_by_rules(docs, labels), score_toxicity(docs, labels, F.lit(True))):
        assert result.count() == 0
