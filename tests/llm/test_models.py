"""Quality, language and address classifiers: held-out accuracy and odd rows."""

import os
import zlib

from pyspark.sql import functions as F

from conftest import spark
from corpus import ODD_TEXTS, documents, rows
from leadtime.llm import language_id, quality_model, url_filter
from leadtime.llm.text import held_out

BIG = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


def test_quality_of_documents_held_out(spark):
    found = quality_model.document_quality(spark, BIG).where("held_out").toPandas().set_index("doc_id")
    labels = spark.read.parquet(f"{BIG}/labels.parquet").toPandas().set_index("doc_id")
    both = found.join(labels, how="inner")
    assert both["score"].between(0, 1).all()
    good, bad = both[both["quality"] == 1], both[both["quality"] == 0]
    print("kept of good", (good["predicted"] == 1).mean(), "caught of bad", (bad["predicted"] == 0).mean())
    assert (good["predicted"] == 1).mean() > 0.97
    assert (bad["predicted"] == 0).mean() > 0.85


def test_quality_rules_are_few_and_odd_texts_have_scores(spark):
    docs, labels = (spark.read.parquet(f"{BIG}/{t}.parquet") for t in ("documents", "labels"))
    intercept, rules = quality_model.fit_rules(quality_model.labelled_statistics(docs, labels, max_labels=2000))
    assert 1 <= len(rules) <= 150
    scored = quality_model.score_quality(documents(spark, ODD_TEXTS), intercept, rules).collect()
    assert len(scored) == len(ODD_TEXTS) and all(0 <= r.score <= 1 for r in scored)


def test_quality_without_both_labels(spark):
    labels = spark.createDataFrame([(0, 1), (1, 1)], "doc_id long, quality int")
    docs = documents(spark, ["a", "b"])
    intercept, rules = quality_model.fit_rules(quality_model.labelled_statistics(docs, labels))
    assert intercept > 0 and rules == []
    assert quality_model.fit_rules(quality_model.labelled_statistics(docs, labels.limit(0))) == (0.0, [])


def test_language_of_documents_held_out(spark):
    found = language_id.document_languages(spark, BIG).where("held_out").toPandas().set_index("doc_id")
    langs = spark.read.parquet(f"{BIG}/documents.parquet").select("doc_id", "lang").toPandas().set_index("doc_id")
    both = found.join(langs)
    assert (both["lang_pred"] == both["lang"]).mean() > 0.995


def test_language_mixtures_and_odd_texts(spark):
    english, german = "the house and the garden that we saw with them ", "das haus und der garten den wir nicht sahen "
    docs = documents(spark, [english * 20, german * 20] * 3 + ["x", None], langs=["en", "de"] * 3 + [None, "en"])
    languages, profiles = language_id.learn_profiles(docs)
    assert languages == ["de", "en"]
    found = language_id.identify_languages(
        documents(spark, [english * 10 + german * 40, *ODD_TEXTS, "½ 12 ② Ⅷ", "12345 !!!"]), languages, profiles).collect()
    assert found[0]["langs"] == ["de", "en"] and 0.7 < found[0]["score"] < 0.9
    by_id = {r["doc_id"]: r["lang_pred"] for r in found}
    assert [by_id[i] for i in (1, 2, 3, 4, len(by_id) - 2, len(by_id) - 1)] == ["und"] * 6
    kept = language_id.keep_known_languages(docs)
    assert kept.columns == docs.columns and kept.count() == 7


def test_texts_in_several_known_languages_stay(spark):
    parts = ["the house and the garden that we saw with them ", "das haus und der garten den wir nicht sahen ",
             "la maison et le jardin que nous avons vus avec eux "]
    mixed = "".join(part * 20 for part in parts)
    docs = documents(spark, [*(part * 20 for part in parts), mixed, "12345 !!!"], langs=["en", "de", "fr", None, None])
    assert rows(language_id.keep_known_languages(docs), "doc_id") == [(0,), (1,), (2,), (3,)]
    unlabelled = documents(spark, ["some text", "12345 !!!", None], langs=[None] * 3)
    assert rows(language_id.keep_known_languages(unlabelled), "doc_id") == [(0,)]


def test_language_without_labels(spark):
    docs = documents(spark, ["some text"], langs=[None])
    assert rows(language_id.identify_languages(docs, *language_id.learn_profiles(docs)), "lang_pred") == [("und",)]


def test_rules_and_parts_of_addresses(spark):
    urls = [None, "no address", "http://WWW.Example.org/es/1?x=/y", "http://a.example.org/en/12", "http://example.org",
            "http://org/", "https://x.com/de/a/b#c", "https://xcom/de/", "ftp://myexample.org/es/1", "http://a.com?b/fr/",
            "x://y://z/w"]
    pages = spark.createDataFrame([(i, url, "h") for i, url in enumerate(urls)], "page_id long, url string, host string")
    found = url_filter.judge_urls(pages, url_filter.fit_url_model(spark)).orderBy("page_id").collect()
    assert [(r["host"], r["path"], r["rule"]) for r in found] == [
        ("", "", None), ("", "", None), ("www.example.org", "/es/1", "example.org/es/"),
        ("a.example.org", "/en/12", "example.org/en/1"), ("example.org", "", None), ("org", "/", "org/"),
        ("x.com", "/de/a/b", "com/de/"), ("xcom", "/de/", None), ("myexample.org", "/es/1", "org/"),
        ("a.com", "", None), ("y:", "//z/w", None)]
    assert [found[i]["verdict"] for i in (2, 3, 5, 6, 8)] == ["block", "block", "allow", "block", "allow"]


def test_addresses_of_known_bad_hosts_are_blocked(spark):
    found = url_filter.page_url_verdicts(spark, BIG).where("rule is null").toPandas()
    bad = found["host"].str.contains("spam|adult|pills|casino|bets|ads-")
    print((found["verdict"][bad] == "block").mean(), (found["verdict"][~bad] == "allow").mean())
    assert (found["verdict"][bad] == "block").mean() > 0.97
    assert (found["verdict"][~bad] == "allow").mean() > 0.99


def test_held_out_documents(spark):
    found = spark.range(50).select(held_out(F.col("id"))).collect()
    assert [r[0] for r in found] == [zlib.crc32(str(i).encode()) % 5 == 0 for i in range(50)]
