"""URL rules against a plain reading of them, and the model on hosts it has not seen. All hosts are made up."""

from __future__ import annotations

import re

import pytest

from candlelab.llm.url_filters import BLOCKED, RULES, judge_urls, labelled_urls, run_url_verdicts, train_url_model


def expected(url):
    _, found, rest = (url or "").partition("://")
    host = re.match(r"[^/?#]*", rest)[0] if found else ""
    path = re.match(r"[^?#]*", rest[len(host) :])[0]
    host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
    fits = [r for r in RULES if (host == r.host or host.endswith("." + r.host)) and path.startswith(r.path)]
    best = max(fits, key=lambda r: len(r.name), default=None)
    return host, path, best and best.name, best and best.verdict


@pytest.fixture(scope="module")
def model(spark):
    return train_url_model(labelled_urls(spark))


def test_all_pages(spark, data_dir):
    urls = {r.page_id: r.url for r in spark.read.parquet(f"{data_dir}/pages.parquet").collect()}
    rows = run_url_verdicts(spark, data_dir).collect()
    assert sorted(r.page_id for r in rows) == sorted(urls)
    for r in rows:
        host, path, rule, verdict = expected(urls[r.page_id])
        assert (r.host, r.path, r.rule) == (host, path, rule)
        assert r.verdict == (verdict or ("block" if r.block_chance > 0.6 else "allow"))
        if rule is None and host:
            assert (r.verdict == "block") == bool(re.search("casino|bets|adult|spam|pills|ads-", host)), host


def test_odd_urls(spark, model):
    urls = [None, "", "x.org/a", "http://", "HTTP://Ä.Example.ORG/en/1#x", "http://org", "a://b.com?x=/fr/", "a://b://c.com/de/", "http://com/de/\n?", "http://x.org" + "/a" * 5000]
    table = spark.createDataFrame([(i, u, "h") for i, u in enumerate(urls)], "page_id int, url string, host string")
    for r in judge_urls(table, RULES, model).collect():
        assert (r.host, r.path, r.rule) == expected(urls[r.page_id])[:3]
    assert judge_urls(table.limit(0), RULES, model).collect() == []


UNSEEN = {
    "gambling": "grand-casino royal-roulette lottery-jackpot poker-night casino-win",
    "betting": "free-bets tennis-betting daily-bets",
    "adult": "adult-films adult-x porn-clips xxx-live",
    "medicines": "cheap-pills viagra-store sleeping-pills",
    "spam": "spam-farm backlinks-store spam-site",
    "adverts": "ads-track adserver doubleclick banner-ads video-ads",
    "trackers": "tracker visitor-tracking mail-tracker",
    "replicas": "replica-rolex replica-shoes",
    "swindles": "quick-loans free-prize crypto-money",
    "piracy": "keygen-world torrents-hub warez-games",
}
WANTED = """
red-barn postcards gardening history-notes beads leads-choir roadside railtrack-museum stadium spandau-news winery adelaide-times bakery
potter-studio pillar-church lotus-yoga thunder-valley master-classes mathematics castle-tours
""".split()


def test_unseen_hosts(spark, model):
    """Every kind of unwanted host is told from names that the labelled addresses lack, and wanted hosts stay allowed."""
    known = {h.partition(".example")[0].rpartition(".")[2] for (h,) in labelled_urls(spark).select("host").collect()}
    kinds = {h: k for k, hosts in UNSEEN.items() for h in hosts.split()} | dict.fromkeys(WANTED, "wanted")
    assert set(UNSEEN) == set(BLOCKED) and not known & set(kinds)
    table = spark.createDataFrame([(h, f"https://{h}.example.com/en/5") for h in kinds], "page_id string, url string")
    wrong = {r.page_id: (kinds[r.page_id], round(r.block_chance, 2)) for r in judge_urls(table, (), model).collect() if (r.verdict == "block") == (kinds[r.page_id] == "wanted")}
    assert not wrong
