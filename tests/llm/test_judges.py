"""Classifiers and filters: plain rewritings where there are some, else accuracy on held-out rows."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pytest
import zstandard
from pyspark.sql import functions as F
from pyspark.sql import functions as F

from grantlens.llm import compression_language, deobfuscation, line_cleaning, rule_ensemble, url_filter
from grantlens.llm import jobs
from grantlens.llm.samples import held_out, smallest_hashes
from tests.llm.conftest import invented_text


@pytest.mark.parametrize("job, label, least", [(jobs.quality_scores, "quality", 0.95), (jobs.toxicity_scores, "toxic", 0.93)])
def test_held_out_accuracy(spark, sf_mid, job, label, least):
    labels = {r.doc_id: r[label] for r in spark.read.parquet(f"{sf_mid}/labels.parquet").collect()}
    rows = [r for r in job(spark, sf_mid).collect() if r.held_out and labels.get(r.doc_id) is not None]
    assert all(0 <= r.score <= 1 for r in rows)
    assert np.mean([r.predicted == labels[r.doc_id] for r in rows]) >= least


def test_languages_of_held_out_texts(spark, sf_mid):
    docs = {r.doc_id: r for r in spark.read.parquet(f"{sf_mid}/documents.parquet").collect()}
    rows = [r for r in jobs.languages(spark, sf_mid).collect() if r.held_out and docs[r.doc_id].lang and len(docs[r.doc_id].text) > 200]
    assert np.mean([r.lang_pred == docs[r.doc_id].lang for r in rows]) >= 0.98


def test_odd_texts_are_scored(spark, odd_docs, odd_texts, no_docs):
    labels = spark.createDataFrame([(i, i % 2, None) for i in range(len(odd_texts))] + [(None, 1, 1)], "doc_id long, quality int, toxic int")
    for table in (odd_docs, no_docs):
        for given in (labels, labels.limit(0)):
            rules = rule_ensemble.fit_rules(table, given)
            assert rule_ensemble.score_quality(table, rules).where("score between 0 and 1").count() == table.count()
        counts = deobfuscation.count_characters(table)
        words = deobfuscation.learn_words(table, labels, counts)
        assert deobfuscation.score_toxicity(table, words, counts).where("score between 0 and 1").count() == table.count()
        found = compression_language.predict_languages(table, compression_language.learn_dictionaries(table))
        assert {r.lang_pred for r in found.collect()} <= {"und"}


def test_obfuscated_words_are_restored(spark, sf_mid):
    reader = deobfuscation.Restorer(deobfuscation.count_characters(spark.createDataFrame(
        [("the rotten lot of the noted tones is rotten and the hen set out",)] * 50, "text string")))
    for written in ("r0tten", "rott3n", "r o t t e n", "r.o.t.t.e.n", "rottttten"):  # made-up obfuscations
        assert "rotten" in reader.words(f"it is {written} now"), written
    assert reader.words("Plain words stay, 12 too!") == {"plain", "words", "stay", "too"}


def test_every_obfuscated_spelling_is_scored(spark):
    clean, toxic = "the moon shone on the radio less and less, hello", "you worthless moron, you stupid idiot"
    docs = spark.createDataFrame([(i, f"{(clean, toxic)[i % 2]} {'abcdefghij'[i // 2 % 10]}{'klmnopqrst'[i // 20]}") for i in range(200)],
                                 "doc_id long, text string")
    counts = deobfuscation.count_characters(docs)
    weights = deobfuscation.learn_words(docs, docs.selectExpr("doc_id", "int(doc_id % 2) toxic"), counts)
    # Made-up obfuscations: last signs, doubled letters, underscores, signs among spaced letters.
    written = ["worthle$$", "worthle$$!", "stuupid", "wworthlesss", "i_d_i_o_t", "m 0 r 0 n", "m_0_r_0_n", "mor0n", "id1ot", "1d1ot", "moon", "hello!", "less"]
    texts = spark.createDataFrame([(i, f"see the {w} there") for i, w in enumerate(written)], "doc_id long, text string")
    found = {written[r.doc_id]: r.score > 0.5 for r in deobfuscation.score_toxicity(texts, weights, counts).collect()}
    assert found == {w: w not in ("moon", "hello!", "less") for w in written}


def test_samples_are_the_smallest_hashes_of_each_class(spark):
    rows = spark.range(60_000).selectExpr("id doc_id", "int(id % 50 = 0) label", "id % 3 = 0 as odd")
    chosen = smallest_hashes(rows, "label", 300).collect()
    for label in (0, 1):
        ranked = rows.where(f"label = {label}").selectExpr("doc_id", "xxhash64(doc_id) h").orderBy("h").limit(300).collect()
        assert {r.doc_id for r in chosen if r.label == label} == {r.doc_id for r in ranked}
    assert smallest_hashes(rows.limit(5), "label", 300).count() == 5 and smallest_hashes(rows.limit(0), "label", 3).count() == 0


def test_excerpts_come_from_the_whole_text(spark):
    long = "".join(chr(97 + i // 1000) for i in range(10_000))
    texts = spark.createDataFrame([(long,), ("short",), (None,)], "text string")
    found = [r[0] for r in texts.select(compression_language.excerpt(F.col("text"), 60)).collect()]
    assert found[0].split("\n") == [long[at:at + 10] for at in (0, 1998, 3996, 5994, 7992, 9990)] and found[1:] == ["short", None]


def test_language_is_that_of_the_smallest_result(spark, sf_mid):
    """Against compressing each text by hand."""
    texts = {lang: invented_text(seed, 300) for seed, lang in enumerate(("aa", "bb", "cc"))}
    dictionaries = {lang: text.encode() for lang, text in texts.items()}
    asked = [" ".join(text.split()[at:at + 30]) for text in texts.values() for at in (0, 100, 200)]
    docs = spark.createDataFrame(list(enumerate(asked)), "doc_id long, text string")
    for row in compression_language.predict_languages(docs, dictionaries).collect():
        sizes = {}
        for lang, data in dictionaries.items():
            words = zstandard.ZstdCompressionDict(data, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            plain = asked[row.doc_id].lower().encode()
            sizes[lang] = len(zstandard.ZstdCompressor(dict_data=words, level=6, write_content_size=False).compress(plain))
        assert row.lang_pred == min(sorted(sizes), key=sizes.get)


def test_line_measures_equal_plain_counts(odd_docs, odd_texts):
    for r in line_cleaning.clean_lines(odd_docs).collect():
        text = odd_texts[r.doc_id] or ""
        words = re.findall("[^\x20\x09-\x0D]+", text)
        windows = list(zip(words, words[1:], words[2:]))
        many = Counter(windows)
        repeated = {i + k for i, w in enumerate(windows) if many[w] > 1 for k in range(3)}
        lines = [x for x in text.split("\n") if re.search("[^\x20\x09-\x0D]", x)]
        assert (r.n_words, r.word_chars, r.n_dup_lines, r.n_repeat_words) == (
            len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(repeated))
        assert r.n_symbols == len(re.findall("[#*$%&|<>]", text))
        assert r.base_failed == (len(words) < 50 or 100 * len(repeated) > 50 * len(words))


def test_lines_are_removed_and_heavy_losses_rejected(spark):
    good = "\n".join(" ".join(f"word{i}{k}" for k in "abcdefghij") + "." for i in range(8))
    menu = "Home | News | Sport | About\nAll rights reserved.\nBuy!!! Now!!! Here!!!"
    shout = "\n".join(" ".join(f"BUY{i}{k}!!" for k in "abcdefgh") for i in range(12))
    docs = spark.createDataFrame([(1, f"{good}\n{menu}"), (2, f"Hello there.\n{shout}")], "doc_id long, text string")
    rows = {r.doc_id: r for r in line_cleaning.clean_lines(docs).collect()}
    assert rows[1].kept and rows[1].cleaned == good
    assert not rows[2].kept and not rows[2].base_failed


@pytest.mark.parametrize("line", ["© 2024 Beispiel GmbH. Alle Rechte vorbehalten.", "IMPRESSUM und Datenschutz", "TOUS DROITS RÉSERVÉS", "Lire la suite",
                                  "Política de privacidad", "SUSCRÍBETE a nuestro boletín", "Read more"])
def test_page_furniture_of_several_languages(spark, line):
    good = "\n".join(" ".join(f"word{i}{k}" for k in "abcdefghij") + "." for i in range(8))
    row = line_cleaning.clean_lines(spark.createDataFrame([(1, f"{good}\n{line}")], "doc_id long, text string")).first()
    assert row.kept and row.cleaned == good


def test_automaton_equals_regular_expressions():
    made = np.random.default_rng(4)
    text = lambda most, letters: "".join(made.choice(list(letters), made.integers(0, most))).encode()
    patterns = [text(9, "ab*") for _ in range(60)] + [b"*", b"", b"a" * 70]
    texts = [text(14, "ab") for _ in range(300)] + [b"", b"a" * 70]
    hits = url_filter.GlobAutomaton(patterns).match(texts)
    for i, pattern in enumerate(patterns):
        plain = re.compile(pattern.replace(b"*", b".*"))
        assert [bool(plain.fullmatch(t)) for t in texts] == hits[:, i].tolist(), pattern


def test_page_rules(spark):
    urls = ["http://A.Example.com/en/1?x", "https://www.example.com/en/", "http://b.net/fr/#a", "http://b.net", None, "no url", "",
            "ftp://xexample.com/en/", "http://casino-king.org/a", "http://b.org/casino", "http://c.org?u=http://a.com/", "http://b.net/fr/"]
    table = spark.createDataFrame([(i, u, "h") for i, u in enumerate(urls)], "page_id long, url string, host string")
    found = [(r.host, r.path, r.rule, r.verdict) for r in sorted(url_filter.judge_urls(table, jobs.PAGE_RULES).collect())]
    assert found == [
        ("a.example.com", "/en/1", "example.com/en/", "block"), ("www.example.com", "/en/", "www.example.com/en/", "allow"),
        ("b.net", "/fr/", "net/fr/", "block"), ("b.net", "", None, "allow"), ("", "", None, "allow"), ("", "", None, "allow"),
        ("", "", None, "allow"), ("xexample.com", "/en/", "com/", "allow"), ("casino-king.org", "/a", None, "block"),
        ("b.org", "/casino", None, "allow"), ("c.org", "", None, "allow"), ("b.net", "/fr/", "net/fr/", "block")]
    assert url_filter.judge_urls(table.limit(0), jobs.PAGE_RULES).count() == 0


def test_a_quarter_is_held_out(spark):
    assert 200 < spark.range(1000).where(held_out(F.col("id"))).count() < 300
