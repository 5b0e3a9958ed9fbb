"""Text operators against brute force, round trips and held-out labels, on small invented rows."""

from __future__ import annotations

import os
import random
import re

import numpy as np
import pytest
import tiktoken
import xxhash
from pyspark.sql import functions as F

from clearway.llm import byte_bpe, language, mixing, personal_data, quality, sharding, simhash
from clearway.llm.grouping import meeting_tasks, running_totals
from clearway.operators.components import connected_components

SCHEMA = "doc_id long, text string, lang string, source string, size int, fingerprint string, __x int"


@pytest.fixture(scope="module")
def documents(spark):
    """Invented texts: odd ones, exact and near copies, repeated rows, and columns named like results."""
    words = [f"w{i}" for i in range(400)]
    dice = random.Random(4)
    texts = [None, "", "   ", "one", "Two words", "é漢字 x", "A" * 5000, "1 " * 3000]
    base = " ".join(dice.choices(words, k=300))
    texts += [base, base, base.upper(), base + " end", "start " + base]
    texts += [" ".join(dice.choices(words, k=dice.randrange(1, 80))) for _ in range(60)]
    rows = [(i, t, None, ["b", None, "a", "c"][i % 4], 7, "f", 1) for i, t in enumerate(texts)]
    rows += [rows[9], rows[9], (None, base, None, "a", 7, "f", 1), (None, None, None, None, 7, "f", 1)]
    return spark.createDataFrame(rows, SCHEMA)


def test_running_totals_within_groups(spark):
    rows = [(i % 3 or None, i, i * i) for i in range(200)]
    found = running_totals(spark.createDataFrame(rows, "g int, k int, v long"), ["v"], ["g"], ["k"]).collect()
    assert len(found) == 200
    for r in found:
        assert r.v_before == sum(v for g, k, v in rows if g == r.g and k < r.k)


def test_every_pair_of_a_group_meets_once(spark):
    rows = spark.createDataFrame([(1, i) for i in range(50)] + [(2, 99)], "g int, i long")
    dealt = meeting_tasks(rows, ["g"], "i", 10).collect()
    met = [(a.i, b.i) for a in dealt for b in dealt
           if a.i < b.i and (a.g, a.first, a.second) == (b.g, b.first, b.second)
           and (a.first == a.second or a.block != b.block)]
    assert sorted(met) == [(a, b) for a in range(50) for b in range(a + 1, 50)]


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(200, 200)]
    found = {r.node: r.root for r in
             connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert len(found) == 41 + 30
    assert len({found[i] for i in range(41)}) == 1 and len({found[i] for i in range(100, 130)}) == 1
    assert found[0] != found[100]


def test_mix_reaches_targets(documents):
    plan = mixing.mixing_plan(documents).collect()
    assert len(plan) == documents.count()
    for r in plan:
        assert 0 <= r.taken <= 2 * r.size
    sources = {r.source: (r.source_size, r.target) for r in plan}
    total = sum(size for size, _ in sources.values())
    assert sum(t for _, t in sources.values()) == pytest.approx(1.5 * total)
    for source, (size, target) in sources.items():
        own = [r for r in plan if r.source == source]
        assert size == sum(r.size for r in own) and target <= 2 * size
        assert abs(sum(r.taken for r in own) - target) <= max(r.size for r in own)
    mixed = mixing.mix_sources(documents)
    assert mixed.columns == documents.columns
    copies = {}
    for r in mixed.collect():
        copies[r.doc_id, r.text] = copies.get((r.doc_id, r.text), 0) + 1
    assert {k for k, n in copies.items() if k[0] == 20} == {(20, t.text) for t in mixed.collect() if t.doc_id == 20}
    assert sum(len((t or "").split()) * n for (_, t), n in copies.items()) == pytest.approx(
        sum(r.taken for r in plan), abs=1000)


def test_shards_are_contiguous_and_even(spark):
    rows = spark.createDataFrame([(i, 10 + i % 7) for i in range(1000)] + [(None, 5)], "doc_id int, n long")
    found = sorted(sharding.shard_by_bytes(rows, 8, "n", ["doc_id"]).collect(),
                   key=lambda r: (r.doc_id is not None, r.doc_id or 0))
    assert [r.shard for r in found] == sorted(r.shard for r in found)
    sizes = [sum(r.n for r in found if r.shard == s) for s in range(8)]
    assert max(sizes) - min(sizes) <= 2 * 16
    for s in range(8):
        assert [r.slot for r in found if r.shard == s] == list(range(sum(r.shard == s for r in found)))


def plain_simhash(text: str | None) -> int:
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    if not words:
        return 0
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[i:i + 4]), 42) for i in range(max(1, len(words) - 3))]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def test_simhash_groups_match_brute_force(documents):
    rows = documents.collect()
    prints = [plain_simhash(r.text) for r in rows]
    group = list(range(len(rows)))
    for _ in rows:
        group = [min(group[j] for j in range(len(rows)) if (prints[i] ^ prints[j]).bit_count() <= 4)
                 for i in range(len(rows))]
    least = {g: min((r.doc_id for r, h in zip(rows, group) if h == g and r.doc_id is not None), default=None)
             for g in group}
    found = simhash.near_duplicates(documents).collect()
    key = lambda r: tuple((x is None, x or 0) for x in r)
    assert sorted([(r.doc_id, r.fingerprint % (1 << 64), r.component_id) for r in found], key=key) == sorted(
        [(r.doc_id, p, least[g]) for r, p, g in zip(rows, prints, group)], key=key)
    kept = simhash.drop_near_duplicates(documents)
    assert kept.columns == documents.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(least[g] for g in set(group))


def test_trie_join_finds_every_close_pair():
    random_keys = np.random.default_rng(1).integers(0, 1 << 63, 300, dtype=np.uint64)
    keys = np.unique(np.concatenate([random_keys, random_keys ^ np.uint64(0b1011), random_keys[:9] ^ np.uint64(31)]))
    found = {tuple(sorted(p)) for a, b in simhash.close_pairs(keys, np.array([[0, len(keys)] * 2]), 4)
             for p in zip(a.tolist(), b.tolist())}
    assert found == {(i, j) for i in range(len(keys)) for j in range(i + 1, len(keys))
                     if int(keys[i] ^ keys[j]).bit_count() <= 4}


def test_languages_are_told_apart_and_odd_texts_are_not(spark):
    # Made-up languages: each has its own syllables.
    syllables = {"aa": ["ba", "lo", "mi", "tu"], "bb": ["sch", "erk", "nz", "ott"], "cc": ["éa", "oui", "que", "ç"]}
    dice = random.Random(2)
    word = lambda lang: "".join(dice.choices(syllables[lang], k=dice.randrange(1, 5)))
    rows = [(i, " ".join(word(lang) for _ in range(90)), lang) for i in range(120) for lang in [sorted(syllables)[i % 3]]]
    known = language.language_dictionaries(spark.createDataFrame(rows[:90] + [(1, None, "aa"), (2, "x", None)],
                                                                 "doc_id long, text string, lang string"))
    odd = [(500, None, None), (501, "", None), (502, "12 34 !!", None)]
    found = {r.doc_id: r for r in language.identify_language(
        spark.createDataFrame(rows[90:] + odd, "doc_id long, text string, lang string"), known).collect()}
    assert all(found[i].lang_pred == lang and found[i].accepted and 0 < found[i].score <= 1 for i, _, lang in rows[90:])
    assert all(found[i].lang_pred == "und" and not found[i].accepted for i, _, _ in odd)


def test_tokens_match_the_vocabulary_and_decode(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    ranks = byte_bpe.read_ranks(path)
    plain = tiktoken.Encoding("plain", pat_str=byte_bpe.SPLIT, mergeable_ranks=ranks, special_tokens={})
    dice = random.Random(3)
    letters = "ab c'sd\n\t  '\x1c\x85  é漢字𝒳١٢½!!#  llre'vé\U0001F600Z9"
    texts = [None, "", "<|endoftext|>", "a" * 20000, " " * 500 + "x", "the" * 300]
    texts += ["".join(dice.choices(letters, k=dice.randrange(60))) for _ in range(500)]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string").selectExpr("*", "'old' as token_ids")
    encoded = byte_bpe.encode_texts(rows, ranks)
    for r in encoded.select("text", "token_ids", byte_bpe.decode_tokens("token_ids", ranks).alias("raw")).collect():
        assert r.token_ids == plain.encode_ordinary(r.text or "")
        assert bytes(r.raw).decode() == (r.text or "")


def test_quality_tells_whole_words_apart():
    text = "Informational informative INFORMATIVE é漢字 x end".encode()
    starts, words = quality.words_of(np.frombuffer(text, np.uint8))
    assert [text[i:i + 3] for i in starts] == [b"Inf", b"inf", b"INF", "é漢".encode()[:3], b"x e", b"end"]
    assert len(set(words.tolist())) == 5 and words[1] == words[2]
    assert quality.passages_of(text)[0, -2] == pytest.approx(5 / 6)
    assert quality.passages_of(b"a" * 2500).shape == (3, quality.FEATURES)
    assert not quality.passages_of(b"").any()


def test_quality_bounds_what_it_learns_from_by_passages(spark):
    rows = spark.createDataFrame([(i, "good text " * 300 if i % 2 else "# $ " * 700) for i in range(60)]
                                 + [(99, "long " * 20_000)], "doc_id long, text string")
    labels = rows.selectExpr("doc_id", "cast(doc_id % 2 as int) quality")
    model = quality.learn_quality(rows, labels, most_passages=60)
    found = {r.doc_id: r.s for r in rows.select("doc_id", quality.quality_score("text", model).alias("s")).collect()}
    assert len(found) == 61 and found[1] > 0.5 > found[0]


def test_quality_learns_from_labels(spark):
    dice = random.Random(5)
    good = lambda: " ".join("".join(dice.choices("etaoin", k=5)) for _ in range(300)) + "."
    bad = lambda: " ".join("".join(dice.choices("ETAOIN", k=5)) + "!!" for _ in range(300))
    rows = [(i, [bad, good][i % 2]()) for i in range(160)]
    documents = spark.createDataFrame(rows + [(900, None), (901, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(100)] + [(5, None), (None, 1)], "doc_id long, quality int")
    model = quality.learn_quality(documents, labels)
    found = {r.doc_id: r.s for r in documents.select("doc_id", quality.quality_score("text", model).alias("s")).collect()}
    assert all((found[i] > 0.5) == bool(i % 2) for i in range(100, 160))
    assert found[900] == found[901] and 0 <= found[900] <= 1


def plain_spans(text: str) -> list[tuple]:
    """Personal data by the plain form of the patterns."""
    kinds = [r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
             r"[0-9]([\x20-]?[0-9])+", r"\+[0-9][\x20().0-9-]+[0-9]"]
    found = []
    for kind, pattern in enumerate(kinds):
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            luhn = sum(int(c) if i % 2 == 0 else sum(divmod(2 * int(c), 10)) for i, c in enumerate(digits[::-1]))
            if [True, all(int(x) < 256 for x in m[0].split(".")) if kind == 1 else True,
                    12 <= len(digits) <= 19 and luhn % 10 == 0, 9 <= len(digits) <= 15][kind]:
                found.append((m.start(), kind, m.end()))
    return sorted(found)


def test_patterns_find_the_plain_spans_and_context_finds_more(spark):
    # Made-up identifiers.
    dice = random.Random(6)
    texts = ["a@b.c_d@e.f x@y@z.org +1 (555) 010-9999 1.2.3.4.5 é 256.1.1.1 010.0.0.001", "x" * 30000 + "@a.b",
             "9" * 30000, "4111 1111-1111 1111 and 4111111111111112", "", None]
    texts += ["".join(dice.choices("a1.2@-+ (9)é", k=80)) for _ in range(300)]
    cards = ["4111111111111111", "5500005555555559", "340000000000009", "6011000990139424", "4012888888881881",
             "5105105105105100", "4222222222222220", "30569309025904"]
    texts += [f"paid by card {card} today" for card in cards] + ["paid by card 4111111111111119 today"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    found = {r.doc_id: r for r in personal_data.find_personal_data(rows).collect()}
    for i, text in enumerate(texts):
        assert [tuple(s) for s in found[i].spans] == plain_spans(text or ""), text
        assert set(found[i].spans) <= set(found[i].all_spans)
    last = found[len(texts) - 1]
    assert not last.spans and [tuple(s) for s in last.all_spans] == [(13, 2, 29)]
    clean = {r.doc_id: r.text for r in personal_data.mask_personal_data(rows).collect()}
    assert clean[len(texts) - 1] == clean[len(texts) - 2] == "paid by card [CARD] today"
    assert clean[5] is None and clean[4] == "" and clean[2] == texts[2]
    clashing = rows.selectExpr("*", "7 spans", "8 text_hash", "9 all_spans")
    assert set(personal_data.mask_personal_data(clashing).select("spans", "text_hash", "all_spans")
               .distinct().collect()) == {(7, 8, 9)}


def test_context_finds_unseen_identifiers_of_every_kind(spark):
    # Made-up identifiers.
    cards = ["4111 1111 1111 1111", "5500 0055 5555 5559", "6011 0009 9013 9424", "4012 8888 8888 1881",
             "5105 1051 0510 5100", "4222 2222 2222 2220", "5555 5555 5555 4444", "3056 930902 5904"]
    names = ["ann", "bob", "cleo", "dan.b", "eve", "finn", "gus", "hal.c"]
    texts = [f"please mail {name}@example.org or call +1 ({i}74) 555-34{i}6 about host 10.0.{i}.7 and card {card} today"
             for i, (name, card) in enumerate(zip(names, cards), 1)]
    unseen = {"mail": "jane.doe(at)example.org", "host": "10.0.9[.]7", "card": "4111 1111 1111 1119",
              "call": "(974) 555-3436"}
    texts += [f"please {word} {value} today" for word, value in unseen.items()]
    texts += ["mail state-of-the-art news", "call 12 people in 2024", "1 " * 15000, "a-" * 15000, "1#" * 15000]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    clean = {r.doc_id: r.text for r in personal_data.mask_personal_data(rows).collect()}
    assert [clean[8 + i] for i in range(4)] == [
        f"please {word} [{kind.upper()}] today" for word, kind in zip(unseen, personal_data.KINDS)]
    assert all(clean[i] == texts[i] for i in range(12, len(texts)))


def test_empty_tables_give_empty_results(documents):
    none = documents.where("false")
    assert mixing.mixing_plan(none).count() == mixing.mix_sources(none).count() == 0
    assert simhash.near_duplicates(none).count() == simhash.drop_near_duplicates(none).count() == 0
    assert sharding.shard_by_bytes(none.selectExpr("doc_id", "1L n"), 3, "n", ["doc_id"]).count() == 0
    assert personal_data.find_personal_data(none).count() == 0
    assert language.identify_language(none, language.language_dictionaries(none)).count() == 0
    model = quality.learn_quality(none, none.selectExpr("doc_id", "size quality"))
    assert documents.select(quality.quality_score("text", model).alias("s")).where("s = 0.5").count() == documents.count()


def test_personal_data_in_texts_with_very_many_matches(spark):
    """Invented addresses; spans and masks of a long text equal those of the plain patterns."""
    lines = [f"é {i} from 10.{i % 300}.{i // 250 % 250}.7, user{i}@example.org" for i in range(10_000)]
    text = "\n".join(lines)
    rows = spark.createDataFrame([(1, text)], "doc_id long, text string")
    found = personal_data.find_personal_data(rows).first()
    mails = [(m.start(), 0, m.end()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    hosts = [(m.start(), 1, m.end()) for m in re.finditer(r"[0-9]+(\.[0-9]+){3}", text)
             if all(int(part) < 256 for part in m[0].split("."))]
    assert [tuple(s) for s in found.spans] == sorted(mails + hosts)
    clean = text
    assert set(found.spans) <= set(found.all_spans)
    for start, kind, end in reversed(found.all_spans):
        clean = clean[:start] + ["[EMAIL]", "[IP]"][kind] + clean[end:]
    assert personal_data.mask_personal_data(rows).first().text == clean


def test_overlapping_spans_are_masked_once(spark):
    spans = "array(struct(0 start, 1 kind, 4 end), struct(2 start, 2 kind, 9 end), struct(3 start, 3 kind, 5 end), " \
            "struct(9 start, 0 kind, 10 end))"
    row = spark.sql(f"select 'ab漢defghijkl' text, {spans} spans").select(
        personal_data.masked(F.col("text"), F.col("spans")).alias("masked"),
        personal_data.blanked(F.col("text"), F.col("spans")).alias("blanked")).first()
    assert row.masked == "[IP][EMAIL]kl" and row.blanked == "\n" * 10 + "kl"
