"""Corpus jobs on small tables built here, with nulls, empty and very long texts, ties and repeated rows.

All texts, names, numbers and secrets are made up for the tests.
"""

import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from clientele.llm import hashing, languages, leaks, licences, near_copies, page_text, personal_data, quality_rules, source_mix

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size string, row string, node string"


def prose(seed: int, n: int) -> list[str]:
    pick = random.Random(seed)
    return ["".join(pick.choice(["ka", "lo", "mi", "ru", "te", "so"]) for _ in range(pick.randint(1, 4))) for _ in range(n)]


def table(spark, texts, sources=None):
    """Documents with three further columns whose names the jobs use themselves."""
    rows = [(i, t, "xx", (sources or ["a", "b", None])[i % len(sources or "abc")], 0, "s", "r", "n") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def texts():
    base = prose(1, 300)
    near = base[:150] + ["CHANGED"] + base[151:]
    far = base[:150] + prose(2, 150)
    return [" ".join(base), " ".join(base).upper(), " ".join(near), " ".join(far), None, "", " \n\t", "one two", "One two", "one",
            " ".join(prose(3, 40_000)), "x " * 400, " ".join(base)]


def test_word_hashes_tell_words_apart_across_blocks(monkeypatch):
    import pyarrow as pa
    monkeypatch.setattr(hashing, "_SPAN", 50)
    lines = [" ".join(prose(s, 60)) for s in range(5)] + [None, "", "a" * 200, "é\x0bÉ"]
    hashes, rows, starts, ends = hashing.word_hashes(*hashing.text_bytes(pa.array(lines)))
    lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    words = [(i, w) for i, t in enumerate(lines) for w in WORD.findall((t or "").translate(lower))]
    assert [r for r, _ in words] == rows.tolist()
    assert len(set(hashes.tolist())) == len({w for _, w in words})
    assert len({(h, w) for h, (_, w) in zip(hashes.tolist(), words)}) == len({w for _, w in words})


def test_near_copies_match_brute_force(spark, texts):
    docs = table(spark, texts)
    lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    sets = []
    for text in texts:
        words = WORD.findall((text or "").translate(lower))
        sets.append({tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    group = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                group = [min(group[a], group[b]) if g in (group[a], group[b]) else g for g in group]
    found = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_copies.near_copy_groups(docs).collect()}
    assert found == {i: (len(sets[i]), group[i], group[i] == i) for i in range(len(texts))}
    kept = near_copies.drop_near_copies(docs)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {i for i, g in enumerate(group) if g == i}
    assert near_copies.near_copy_groups(docs.limit(0)).count() == 0


def test_a_corpus_drops_copies_that_overlap_by_four_fifths(spark):
    texts = []
    for i in range(20):
        words = prose(600 + i, 204)
        texts += [" ".join(words), " ".join([*words[:50], "CHANGED", *words[51:100], "CHANGED", *words[101:150], "CHANGED", *words[151:180], "CHANGED", *words[181:]])]
    docs = table(spark, texts)  # 180 of 220 shingles are common: 82 %
    assert sorted(r.doc_id for r in near_copies.drop_near_copies(docs).collect()) == list(range(0, 40, 2))
    assert near_copies.near_copy_groups(docs).where("kept").count() == 40
    assert (near_copies.band_length(85), near_copies.band_length(80)) == (5, 4)


def test_overlap_estimate_is_close():
    draw = np.random.default_rng(1)
    for common in (200, 600, 950):
        shared, rest = draw.integers(1, 1 << 63, common, dtype=np.uint64), draw.integers(1, 1 << 63, (2, 1000 - common), dtype=np.uint64)
        sketch = near_copies.set_sketches([np.r_[shared, rest[0]], np.r_[shared, rest[1]]])
        found = near_copies.estimate_overlap(sketch[:1], sketch[1:], np.array([1000.0]), np.array([1000.0]))[0]
        assert abs(found - common / (2000 - common)) < 0.15


def test_quality_measures_match_brute_force(spark, texts):
    texts = [*texts, "a b c d e f\n\na b c d e f\na b c d e f", "#$ word | word " * 20]
    found = {r.doc_id: r for r in quality_rules.quality_verdicts(table(spark, texts)).collect()}
    for i, text in enumerate(texts):
        words, lines = WORD.findall(text or ""), [x for x in (text or "").split("\n") if WORD.search(x)]
        windows = [tuple(words[j:j + 5]) for j in range(len(words) - 4)]
        counts = {w: windows.count(w) for w in set(windows)} if len(words) < 1000 else {}
        repeated = {j + k for j, w in enumerate(windows) if counts.get(w, 1) > 1 for k in range(5)}
        r = found[i]
        assert (r.n_words, r.word_chars, r.n_dup_lines) == (len(words), sum(map(len, words)), len(lines) - len(set(lines)))
        assert r.n_symbols == sum((text or "").count(c) for c in "#*$%&|<>")
        if len(words) < 1000:
            assert r.n_repeat_words == len(repeated)
            assert r.base_failed == (len(words) < 10 or 100 * len(repeated) > 20 * len(words))
        assert not (r.base_failed and r.kept)


def test_host_with_only_bad_texts_is_rejected(spark):
    good, rows = " ".join(prose(5, 60)), []
    for host, bad in (("clean", 0), ("mixed", 10), ("junk", 58)):
        rows += [(len(rows) + i, "bad" if i < bad else f"{good} {host}{i}", host) for i in range(60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    kept = {h: sum(1 for r in quality_rules.drop_rejected(docs).collect() if r.source == h) for h in ("clean", "mixed", "junk")}
    assert kept == {"clean": 60, "mixed": 50, "junk": 0}


def test_personal_data_spans_and_redaction(spark):
    texts = ["é Mail me.x+y@mail-1.example.com, or a@b@c.de now", "at 10.0.0.255 not 10.0.0.256 or 1.2.3.4.5.6.7.8", "card 4539 1488 0343 6467 no 4539 1488 0343 6468",
             "call +1 (377) 555-0271 or +12", None, "", "9" * 30_000, "a@b.c " * 300, *(f"{w} password={hashlib.md5(w.encode()).hexdigest()[:18]} {'Donaudampfschifffahrt' * 2}" for w in prose(9, 40))]
    found = {r.doc_id: r for r in personal_data.personal_data_report(table(spark, texts)).collect()}
    assert [(found[i].n_email, found[i].n_ip, found[i].n_card, found[i].n_phone) for i in range(8)] == \
        [(2, 0, 0, 0), (0, 3, 0, 0), (0, 0, 1, 0), (0, 0, 0, 1), (0, 0, 0, 0), (0, 0, 0, 0), (0, 0, 0, 0), (300, 0, 0, 0)]
    last = (299 * 6, 299 * 6 + 5)
    assert found[7].spans.split(",")[-1] == f"email:{last[0]}:{last[1]}"
    assert found[4].base_sha256 == hashlib.sha256(b"").hexdigest()
    hidden = {r.doc_id: r.text for r in personal_data.redact(table(spark, texts)).collect()}
    assert hidden[0] == "é Mail [EMAIL], or a@[EMAIL] now" and hidden[4] is None and hidden[7] == "[EMAIL] " * 300
    assert all("password=[SECRET] Donau" in hidden[i] for i in range(8, 48))


def test_a_rare_secret_is_found_among_many_long_words(spark, monkeypatch):
    monkeypatch.setattr(personal_data.train_selector, "__defaults__", (200,))
    secret = "password=" + hashlib.md5(b"made up").hexdigest()[:18]
    words = [" ".join(w * 4 for w in prose(400 + i, 60)) for i in range(40)]
    hidden = {r.doc_id: r.text for r in personal_data.redact(table(spark, [*words, secret, *["Donaudampfschifffahrt 12"] * 300])).collect()}
    assert hidden[40] == "password=[SECRET]" and hidden[0] == words[0] and hidden[50] == "Donaudampfschifffahrt 12"


def test_all_proposals_are_learned_from(spark):
    """However little the examples may weigh, each of them counts in training and for the cut-off."""
    # Passwords made up for the test.
    texts = [f"{w} password={hashlib.md5(w.encode()).hexdigest()[:18]} {w * 4}" for w in prose(7, 80)]
    proposals = table(spark, texts).select(personal_data.propose(F.col("text")).alias("proposals"))
    assert "CASE WHEN" in personal_data.train_selector(proposals, 2)


def test_numbers_in_further_formats_are_found(spark):
    # Numbers made up for the test; the account number is the usual example.
    texts = ["phone 030 555 01 23 now", "to DE89 3704 0044 0532 0130 00, please", "it is 078-05-1120.", "passport no. C1234567 ok", "in 2019 2020 and 1 000 000 people",
             "to DE89 3704 0044 0532 0130 01, please", "tokens 500 000 used"]
    hidden = {r.doc_id: r.text for r in personal_data.redact(table(spark, texts)).collect()}
    assert [hidden[i] for i in range(7)] == ["phone [SECRET] now", "to [SECRET], please", "it is [SECRET].", "passport no. [SECRET] ok", *texts[4:]]


def test_leaks_survive_edits_and_clean_texts_stay(spark):
    items = [prose(100 + i, 30) for i in range(20)]
    benchmark = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(items)] + [(90, None), (91, "")], "item_id long, text string")
    around = [prose(200 + i, 80) for i in range(40)]
    edited = [w[:12] + ["zz"] + w[13:20] + w[21:] if i % 2 else w for i, w in enumerate(items)]
    docs = table(spark, [" ".join(around[i][:i] + edited[i] + around[i][i:]) for i in range(20)] + [" ".join(a) for a in around[20:]] + [None, ""])
    found = {(r.doc_id, r.item_id): (r.first_word, r.edits) for r in leaks.find_leaks(docs, benchmark).collect()}
    assert found == {(i, i): (i, 2 if i % 2 else 0) for i in range(20)}
    assert leaks.drop_leaks(docs, benchmark).count() == 22


def test_best_match_is_the_edit_distance():
    pick = random.Random(4)
    for _ in range(60):
        item, window = [np.array([pick.randrange(4) for _ in range(n)], np.uint64) for n in (pick.randint(1, 8), pick.randint(1, 12))]
        row = [0] * (len(window) + 1)
        for i, x in enumerate(item, 1):
            last, row[0] = row[0], i
            for j, y in enumerate(window, 1):
                last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + int(x != y))
        assert leaks.best_match(item, window)[0] == min(row)


def test_small_hosts_that_differ_by_chance_get_the_common_rate(spark):
    rates = lambda rows: {r.source: r.host_failure_rate for r in quality_rules.judge_hosts(spark.createDataFrame(rows, "source string, failed boolean")).collect()}
    by_chance = [(f"host{i}", failed) for i in range(40) for failed in (i % 2 == 0, i % 4 < 2)]
    assert set(rates(by_chance).values()) == {0.5}
    assert set(rates([(f"host{i}", i < 3) for i in range(12)]).values()) == {0.25}
    assert rates([("only", True), ("only", False)]) == {"only": 0.5}
    apart = rates([("bad", i > 0) for i in range(50)] + [("good", i == 0) for i in range(50)])
    assert apart["bad"] > 0.95 and apart["good"] < 0.05


def test_mix_meets_targets_and_reruns_agree(spark):
    docs = table(spark, [" ".join(prose(i, 1 + i % 90)) for i in range(600)] + [None, ""], ["c", "a", "a", None, "b"])
    mixed = source_mix.mix_sources(docs).collect()
    assert sorted(mixed) == sorted(source_mix.mix_sources(docs).collect()) and len(mixed) == 602
    assert all(0 <= r.taken <= 2 * r.size for r in mixed)
    assert abs(sum({r.source_size: r.target for r in mixed}.values()) - 1.5 * sum(r["size"] for r in mixed)) < 1e-6
    for size, target in {(r.source_size, r.target) for r in mixed}:
        assert abs(sum(r.taken for r in mixed if r.source_size == size) - target) <= 2


def test_small_sources_stay_in_a_large_mix(spark):
    large = spark.range(300).selectExpr("id doc_id", "'large' source", "repeat('x ', 10000) text")
    small = spark.range(300, 320).selectExpr("id doc_id", "concat('host', id) source", "'one two three four five' text")
    mixed = source_mix.mix_sources(large.union(small)).where("size = 5").collect()
    assert len(mixed) == 20 and all(r.taken == r.target == 10 for r in mixed)


def test_highest_quotients_win(spark):
    parties = spark.createDataFrame([("x", 53.0, 7), ("y", 24.0, 7), ("z", 23.0, 7)], "name string, votes double, seats long")
    assert {r["name"]: r.blocks for r in source_mix.apportion(parties, "votes", "seats", [], ["name"]).collect()} == {"x": 3, "y": 2, "z": 2}


def test_languages_by_centroid(spark):
    syllables = {"aa": ["the", "ing", "on"], "bb": ["ung", "sch", "keit"], "cc": ["eau", "ment", "é"]}
    pick = random.Random(6)
    rows = [(i, " ".join("".join(pick.choices(syllables[lang], k=2)) for _ in range(30)), lang) for i in range(90) for lang in [list(syllables)[i % 3]]]
    rows += [(100, None, "aa"), (101, "12 34 !", "bb"), (102, "the", None), (103, "", "cc")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = languages.fit_languages(docs.where("doc_id < 60"))
    found = {r.doc_id: (r.lang_pred, r.score) for r in languages.predict_languages(docs, model).collect()}
    assert all(found[i][0] == lang and 0 < found[i][1] <= 1 for i, _, lang in rows[60:90])
    assert [found[i] for i in (100, 101, 103)] == [("und", 0.0)] * 3 and found[102][0] == "aa"
    assert languages.fit_languages(docs.limit(0)) is None


def test_page_text_leaves_the_frame_out(spark):
    page = lambda body: ("<html><head><title>t</title><script>var a='</p>';</script></head><body><nav><a href='/'>Home</a></nav>"
                         f"<div class='cookie-notice'>We use</div><article><h1>A &amp; B</h1>{body}</article><footer>end</footer></body></html>")
    pages = [("http://h.example/1", page("<p>one <b>two</b>\n three<br>four<p>five")), ("http://h.example/2", page("<p>x</p><aside>ad</aside><div id=comments><p>hi</p></div>")),
             ("http://h.example/3", page("<p>cut")[:-30]), (None, "<p>plain &lt;text&gt;</p><form>no</form>"), ("http://h.example/4", None), ("bad url", "")]
    found = page_text.extract_text(spark.createDataFrame([(i, *p) for i, p in enumerate(pages)], "page_id long, url string, html string"))
    assert [r.text for r in found.orderBy("page_id").collect()] == \
        ["A & B one two three four five", "A & B x", "A & B cut", "plain <text>", "", ""]


def test_articles_in_clipped_or_named_elements_are_kept():
    read = lambda html: [text for slot, text in page_text.text_slots(html) if "!" not in slot]
    for around in ('style="overflow:hidden"', 'aria-hidden="false"', 'class="no-sidebar"', 'class="layout with-footer"', "data-hidden=no"):
        assert read(f"<div {around}><p>all of it</p></div>") == ["all of it"]
    for around in ("hidden", 'aria-hidden="true"', "style='color:red; display: none'", 'style="visibility:hidden"', 'class="wide sidebar"', "id=site_footer", "id=comment-12"):
        assert read(f"<p>seen</p><div {around}><p>not this</p></div>") == ["seen"]
    assert read("<body class=search><form><div class=modal><main>main text</main></div></form><div class=comments><article>hi</article></div>") == ["main text"]
    assert read("<div class=social><article>the only one</article></div>") == ["the only one"]
    assert read("<div hidden><main>unseen</main></div>") == []


def test_wrapper_accepts_all_streams():
    slot = page_text.Slot
    merged = page_text.align([slot("a"), slot("b", repeated=True), slot("c")], [slot("a"), slot("x"), slot("b"), slot("c")])
    assert list(map(str, merged)) == ["a", "x?", "b+", "c"]
    again = page_text.align(merged, [slot("x"), slot("a")])
    assert sorted(map(str, again)) == ["a", "b*", "c?", "x?"]
    assert page_text.read_wrapper(page_text.write_wrapper(again)) == again


@pytest.mark.parametrize("group_pages", [2, 500])
def test_text_that_a_host_repeats_is_template(spark, monkeypatch, group_pages):
    """Without main or article element only the host's wrapper tells frame from content."""
    monkeypatch.setattr(page_text, "GROUP_PAGES", group_pages)
    page = lambda i: (f"<body><div>All rights kept</div>{'<p>Now on sale</p>' if i % 2 else ''}<div><h2>Title {i}</h2><div>Body {i}"
                      f"</div><div>more {i}</div></div><div>Call us</div></body>")
    rows = [(i, "http://many.example/a", page(i)) for i in range(9)]
    rows += [(20 + i, "http://two.example/a", page(2 * i)) for i in range(2)]  # too few pages to tell
    rows += [(30 + i, "http://same.example/a", page(0)) for i in range(5)]  # copies say nothing about a template
    rows += [(40 + i, "http://main.example/a", f"<div>All</div><main><p>Same words</p><p>{i}</p></main>") for i in range(4)]
    found = {r.page_id: r.text for r in page_text.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert [found[i] for i in range(9)] == [f"Title {i} Body {i} more {i}" for i in range(9)]
    assert [found[20 + i] for i in range(2)] == [f"All rights kept Title {2 * i} Body {2 * i} more {2 * i} Call us" for i in range(2)]
    assert {found[30 + i] for i in range(5)} == {"All rights kept Title 0 Body 0 more 0 Call us"}
    assert [found[40 + i] for i in range(4)] == [f"Same words {i}" for i in range(4)]


def test_licences_come_from_the_nearest_directory(spark):
    files = [(1, "a/LICENSE", "Licensed under the Apache License, Version 2.0."), (2, "a/b/c/x.py", "code"), (3, "a/b/COPYING", "Released under the MIT License."),
             (4, "d/y.py", None), (5, "a/z.py", "# This work is licensed under the GNU General Public License, version 3"), (6, None, ""), (2, "a/b/c/x.py", "code")]
    found = licences.file_licences(spark.createDataFrame(files, "file_id long, path string, text string")).collect()
    assert sorted((r.file_id, r.licence, r.licence_dir) for r in found if r.licence) == \
        [(1, "Apache-2.0", None), (2, "MIT", "a/b"), (2, "MIT", "a/b"), (3, "MIT", None), (5, "GPL-3.0", None)]
    assert len(found) == 7


@pytest.mark.parametrize("most_places", [2_000, 3, 0])
def test_repeated_bytes_match_brute_force(spark, most_places):
    from clientele.llm.repeated_bytes import remove_repeats
    line, other = " ".join(prose(70, 60))[:230], " ".join(prose(71, 60))[:199]
    texts = [" ".join(prose(72, 50)) + line, line + "é" + " ".join(prose(73, 50)), other + "1", other + "2", None, "", "ab" * 300,
             " ".join(prose(74, 90)), " ".join(prose(74, 90)), "x" + line[:-1] + "y"]
    data = [(t or "").encode() for t in texts]
    windows = [b[i:i + 200] for b in data for i in range(len(b) - 199)]
    want = []
    for b in data:
        gone = {j for i in range(len(b) - 199) if windows.count(b[i:i + 200]) > 1 for j in range(i, i + 200)}
        spans = sum(1 for i in range(len(b) - 199) if windows.count(b[i:i + 200]) > 1 and i not in {j for k in range(i) if windows.count(b[k:k + 200]) > 1 for j in range(k, k + 201)})
        want.append((len(want), len(b), len(gone), spans, hashlib.sha256(bytes(x for i, x in enumerate(b) if i not in gone)).hexdigest()))
    assert sorted(map(tuple, remove_repeats(table(spark, texts), most_places).collect())) == want
