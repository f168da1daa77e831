"""Allow or block URLs: path rules first, then a logistic regression on character n-grams of host and path."""

from __future__ import annotations

import string
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Labelled addresses: made-up hosts of the kinds that crawls keep, and of each kind that they drop.
ALLOWED = """
news.example.org/politics/2021/budget  blog.gardeners.example/en/roses  docs.project.example/guide/install  www.university.example/research/physics
en.encyclopedia.example/wiki/Volcano  library.example.net/catalogue/item/221  museum.example.org/exhibits/bronze  recipes.kitchen.example/soups/lentil
forum.cyclists.example/t/brakes  www.cityhall.example/services/permits  weather.example.net/forecast/north  journal.example.org/articles/184
m.dailypaper.example/sport/rowing  school.example.edu/courses/algebra  travel.notes.example/fr/alps  health.clinic.example/advice/sleep
www.booksellers.example/reviews/history  code.example.dev/tutorials/sorting  radio.example.fm/programme/morning  www.farmers.example/market/wheat
archive.example.org/letters/1890  science.example.net/astronomy/comets  blog.teacher.example/de/physik  www.orchestra.example/season/concerts
the.northern.example/en/214  www.thornton.example/en/57  m.heather.example/es/301  blog.stationery.example/fr/88  theater.example/de/12
maps.example.org/trails/ridge  www.chess.example/openings/slav  dictionary.example.net/word/lantern  railway.example/timetable/east  art.school.example/painting
m.thatcher.example.com/en/27  m.thrush.example.com/en/403  m.ringer.example.net/es/9  m.anthem.example.org/en/340  m.weather.example/en/1  m.letters.example/fr/3
gathering.example.com/en/5  that.example.com/en/990  theatre.example.net/de/31  earthen.example.com/en/72  www.theorem.example.com/en/12  www.thread.example.net/en/2
blog.stones.example.com/en/101  blog.thistle.example.net/en/848  old-mill.harbour.example/en/4  north-wind.example.com/en/6  the-inn.example.com/en/77
roads-and-bridges.example/en/8  readers-club.example.org/en/41  threads.example.com/en/23  crossroads.example.net/en/4  glass-heads.example.org/en/62  track-and-field.example/results/2  rail-tracks.example/en/19  free-library.example/en/3
winter-sports.example.com/en/12  windmill.example.net/de/7  best-recipes.example/en/9  spanish-course.example/es/1  alphabet.example.com/en/66
m.northwest.example.com/en/24  blog.birthday.example.net/en/31  south.example.org/en/6  m.months.example.com/en/140  health.example.net/en/15  www.mouth.example/de/4
athletes.example.com/en/3  m.within.example.org/en/218  ether.example.net/en/52  rhythm.example.com/en/9  truth.example.org/en/33  method.example.net/en/7
nation.example.com/en/12  station.example.org/en/58  tradition.example.net/fr/3  m.edition.example.com/en/17  fashion.example.org/en/5  table.example.com/en/29
harvest.example.com/en/8  forest.example.net/en/46  garden.example.org/en/2  m.river.example.com/es/11  painter.example.net/en/13  sailor.example.com/en/71
island.example.org/en/10  m.ocean.example.net/en/92  copper.example.com/en/16  velvet.example.org/de/8  marble.example.com/en/38  blog.summer.example.net/fr/21
city-walks.example.com/en/44  country-house.example.org/en/7  stone-tower.example.net/en/30  river-tours.example.com/en/12  youth-hostel.example.org/en/3
old-castle.example.net/en/26  mouse-house.example.com/es/5  southern-cross.example.org/de/9  without.example.com/en/80  thousand.example.com/fr/41
village.example.com/en/14  m.bridge.example.org/en/55  pencil.example.net/en/20  mirror.example.com/es/6  cottage.example.org/en/18  orchard.example.net/en/77
""".split()
BLOCKED = {
    "gambling": """
        casino-royal.example/en/slots  best-casino.example/play  online-casino.example/es/ruleta  m.casino-777.example/jackpot  www.vegas-slots.example/en/3
        live-roulette.example.com/en/5  roulette-club.example/de/2  poker-stars-club.example/table  www.poker-room.example.net/en/8  mega-jackpot.example/spin
        casino.example.com/en/2  casino-bonus.example.net/en/31  royal-casino.example.org/es/4  m.casino-live.example.com/fr/9  spin-casino.example.com/en/17
        lottery-results.example/en/4  euro-lottery.example.com/win  blackjack-pro.example/fr/6  m.free-spins.example/win""",
    "betting": """
        www.sports-bets.example/odds  free-betting.example/tips  bets-online.example/fr/9  live-bets.example.org/en/12  betting-odds.example.com/en/7
        best-bets.example.net/es/3  bets.example.com/en/14  football-betting.example/today  horse-bets.example.com/en/45""",
    "adult": """
        www.adult-cams.example/live  xxx-tube.example/hot  m.adult-dating.example/en/7  porn-hd.example/watch  sex-chat.example/room  m.hot-girls.example/en/3
        xxx.example.com/en/15  xxx-movies.example.net/en/7  adult.example.org/en/28  adult-shop.example.com/es/2  porn-tube.example.org/fr/3
        adult-video.example.com/en/2  free-porn.example.net/en/10  xxx-cams.example.org/de/4  www.sexy-singles.example/en/6""",
    "medicines": """
        www.buy-viagra.example/discount  pills-online.example/rx  diet-pills.example.com/en/4  www.generic-pills.example/order  cialis-shop.example/en/9
        viagra.example.com/en/11  viagra-online.example.org/en/3  pills.example.com/en/8
        cheap-viagra.example.net/es/5  no-prescription-meds.example/buy  canadian-pharmacy-meds.example/en/1""",
    "spam": """
        www.spam-links.example/en/1  link-farm.example/seo  seo-spam.example/es/5  click-farm.example/de/2  buy-backlinks.example/en/3
        spam-blog.example.com/en/8  content-farm.example.net/en/6  cheap-backlinks.example/order  spammy-seo.example.org/en/2""",
    "adverts": """
        ads.example/banner/1  ads-network.example.com/en/5  adserver-one.example/click  www.banner-exchange.example/en/2  popup-ads.example.net/en/7
        ad-click.example.com/en/9  adservice.example/serve  double-click-ads.example/en/1  doubleclicks.example.net/ad  my-banners.example.com/en/3
        ads-server.example.org/en/12  m.ads-media.example/fr/4  adverts.example.com/en/6""",
    "trackers": """
        web-tracker.example/pixel  trackers.example.com/en/4  tracking-pixel.example.net/en/1  user-tracking.example/collect  tracker-one.example.com/en/19  mail-trackers.example.net/es/2  www.click-tracker.example/en/8
        track-users.example.com/en/2  stats-tracker.example.org/en/5  pixel-tracking.example/de/3  ad-tracker.example.com/en/6""",
    "replicas": """
        fake-watches.example/replica  replica-bags.example.com/en/3  www.replica-watches.example/en/7  replicas-shop.example/fr/2  fake-gucci.example/order""",
    "swindles": """
        free-money.example/now  win-prize.example/claim  www.crypto-double.example/invest  loan-fast.example/apply  payday-loans.example.com/en/4
        claim-your-prize.example/en/1  easy-money.example.net/en/6  fast-loans.example/es/2  double-your-crypto.example/en/3""",
    "piracy": """
        warez-crack.example/download  keygen-free.example/serial  torrent-xxx.example/top  cracked-apps.example/en/5  free-torrents.example.com/en/2
        keygen.example.com/en/4  keygen-download.example.org/en/9  warez.example.net/en/13
        serial-keygen.example.net/en/8  warez-zone.example/en/1""",
}

_NOT_IN_HOST = r"^[^/?#]*"


@dataclass(frozen=True)
class Rule:
    """A verdict for a host with its subdomains, for paths that start with ``path``."""

    verdict: str
    host: str
    path: str

    @property
    def name(self) -> str:
        return self.host + self.path


RULES = (
    Rule("allow", "org", "/"), Rule("block", "example.org", "/es/"), Rule("block", "example.org", "/en/1"),
    Rule("allow", "com", "/fr/"), Rule("block", "com", "/de/"),
)


def host_and_path(url: str) -> tuple[Column, Column]:
    """What follows the first ``://``, as host with A-Z in lower case, and path; both empty without it."""
    at = F.instr(F.col(url), "://")
    rest = F.when(at > 0, F.substr(F.col(url), at + 3)).otherwise("")
    host = F.regexp_extract(rest, _NOT_IN_HOST, 0)
    path = F.regexp_extract(F.substr(rest, F.length(host) + 1), r"^[^?#]*", 0)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase), path


def match_rules(rules: tuple[Rule, ...]) -> Column:
    """The longest rule that fits ``host`` and ``path``, as a struct of its name and verdict; null if none does."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule in sorted(rules, key=lambda r: len(r.name)):
        of_host = (F.col("host") == rule.host) | F.endswith("host", F.lit("." + rule.host))
        found = F.when(of_host & F.startswith("path", F.lit(rule.path)), F.struct(F.lit(rule.name).alias("rule"), F.lit(rule.verdict).alias("verdict"))).otherwise(found)
    return found


def with_ngrams(urls: DataFrame, sizes: tuple[int, ...] = (4, 5, 6)) -> DataFrame:
    """Add ``ngrams``: the character n-grams of the host and of the path, each marked with its part; numbers in paths are alike."""

    def grams(part: Column, mark: str) -> list[Column]:
        text = F.concat(F.lit("^"), F.lower(part), F.lit("$"))
        starts = F.sequence(F.lit(1), F.greatest(F.length(text) - 2, F.lit(1)))
        return [F.transform(starts, lambda i: F.concat(F.lit(mark), F.substr(text, i, F.lit(n)))) for n in sizes]

    return urls.withColumn("ngrams", F.concat(*grams(F.col("host"), "h:"), *grams(F.regexp_replace("path", "[0-9]+", "0"), "p:")))


def train_url_model(labelled: DataFrame, buckets: int = 1 << 15) -> PipelineModel:
    """Fit the regression on a small table ``host, path, label`` (1 blocks); n-grams are hashed into ``buckets``."""
    hashing = HashingTF(inputCol="ngrams", outputCol="features", numFeatures=buckets, binary=True)
    rows = hashing.transform(with_ngrams(labelled)).coalesce(1).cache()
    model = LogisticRegression(maxIter=40, regParam=0.02).fit(rows)
    rows.unpersist()
    return PipelineModel([hashing, model])


def labelled_urls(spark: SparkSession) -> DataFrame:
    """The built-in labelled addresses as ``host, path, label``."""
    blocked = " ".join(BLOCKED.values()).split()
    rows = [(*u.partition("/"), label) for urls, label in ((ALLOWED, 0.0), (blocked, 1.0)) for u in urls]
    return spark.createDataFrame([(h, s + p, y) for h, s, p, y in rows], "host string, path string, label double")


def judge_urls(pages: DataFrame, rules: tuple[Rule, ...], model: PipelineModel, limit: float = 0.6) -> DataFrame:
    """``page_id, host, path, rule, verdict, block_chance`` of every row of ``pages`` (``page_id``, ``url``).

    A URL gets the verdict of its longest rule, and otherwise ``block`` if the model's chance exceeds ``limit``. URLs that
    are null or have no ``://`` have an empty host and path and are judged as such. Repeated rows are judged each.
    """
    host, path = host_and_path("url")
    urls = pages.select("page_id", host.alias("host"), path.alias("path")).na.fill("", ["host", "path"])
    scored = model.transform(with_ngrams(urls)).withColumn("block_chance", vector_to_array("probability")[1])
    guess = F.when(F.col("block_chance") > limit, "block").otherwise("allow")
    ruled = scored.withColumn("by_rule", match_rules(rules))
    return ruled.select("page_id", "host", "path", "by_rule.rule", F.coalesce("by_rule.verdict", guess).alias("verdict"), "block_chance")


def run_url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block the URL of every page."""
    return judge_urls(spark.read.parquet(f"{data_dir}/pages.parquet"), RULES, train_url_model(labelled_urls(spark)))
