"""Judges urls: rules by domain and path first, a learned classifier for the rest.

The classifier is a logistic regression on hashed character n-grams of host and
path. It learns from a small table of labelled urls.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F

DIMENSIONS = 1 << 14

# Hosts and paths of the kinds that web crawls block, and of kinds that they keep.
BLOCKED_URLS = """
casino-bonus.test/play www.casino-royal.test/slots m.online-casino.test/ casinoworld.test/
poker-bets.test/join blog.bets-online.test/odds sports-betting.test/tips bet-win.test/
win-big.test/jackpot m.jackpot-slots.test/win free-slots.test/play lucky-win.test/prize free-spins.test/
cheap-meds.test/buy www.buy-pills.test/order online-pills.test/cheap blog.pills-shop.test/ cheap-viagra.test/
cheap-watches.test/replica diet-pills.test/fast m.cheap-rx.test/drugs pharma-cheap.test/ cialis-pills.test/
adult-video.test/watch m.adult-cams.test/live www.xxx-movies.test/hd porn-tube.test/new adult-dating.test/
sex-chat.test/free hot-adult.test/x escort-x.test/city nude-x.test/pics
spam-links.test/a link-farm.test/seo www.spam-blog.test/post blog.farm-links.test/ seo-spam.test/backlinks
ads-click.test/redirect blog.click-ads.test/go popup-ads.test/
banner-ads.test/img free-download-crack.test/keygen warez-crack.test/serial
spam-network.test/ www.content-farm.test/ web-spam.test/ article-farm.test/ m.track-clicks.test/
malware-download.test/exe phish-login.test/verify free-iphone.test/claim payday-loans.test/fast cheap-loans.test/apply
""".split()
KEPT_URLS = """
www.university.test/research blog.science.test/2021/physics city-library.test/catalogue news.daily.test/ m.weather.test/today
www.museum.test/exhibition history.archive.test/letters blog.garden.test/roses cooking.kitchen.test/recipes/soup school.town.test/classes
docs.software.test/manual www.hospital.test/visit m.railway.test/timetable travel.notes.test/ blog.writers.test/essay
forum.cycling.test/thread/88 www.parliament.test/debates encyclopedia.test/wiki/river m.radio.test/programme theatre.test/season
www.bookshop.test/novels blog.mother.test/ the-times.test/world northern.test/ www.thesis.test/
weather-station.test/data www.orchestra.test/concerts m.nature.test/birds blog.teacher.test/lessons health.ministry.test/advice
www.mathematics.test/theorems photo.mountain.test/alps open-maps.test/streets blog.other.test/ thinking.test/
www.another.test/ m.therapy.test/ court.justice.test/rulings blog.bread.test/rye www.astronomy.test/comets
m.gather.test/ stories.test/children www.election.test/results blog.dentist.test/ language.test/grammar
www.ocean.test/tides m.station.test/ blog.ethics.test/articles theory.test/music www.shipping.test/ports
""".split()


class Rule(NamedTuple):
    """Fits a domain, its subdomains and paths that start with `path`."""

    domain: str
    path: str
    verdict: str


RULES = (
    Rule("net", "/", "block"),
    Rule("example.net", "/en/", "allow"),
    Rule("example.com", "/de/", "block"),
    Rule("org", "/fr/", "allow"),
)


def split_url(url: Column) -> tuple[Column, Column]:
    """Host, with A-Z lower-cased, and path; both empty without a scheme."""
    rest = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://(.*)$", 1)
    host = F.translate(F.regexp_extract(rest, r"^([^/?#]*)", 1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return host, F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def n_gram_places(host: str, path: str, sizes: tuple[int, ...] = (3, 4, 5)) -> np.ndarray:
    """Places of the character n-grams of host and path among DIMENSIONS; the two
    parts hash apart, and digits count alike."""
    places = set()
    for part, text in ((b"h", host), (b"p", path)):
        text = "".join("0" if c.isdigit() else c for c in f"^{text}$")
        places.update(crc32(part + text[i : i + n].encode()) % DIMENSIONS for n in sizes for i in range(len(text) - n + 1))
    return np.fromiter(places, dtype=np.int64, count=len(places))


def train_url_model(urls: list[tuple[str, str, int]], rounds: int = 1_500, rate: float = 2.0, decay: float = 1e-4) -> np.ndarray:
    """Weights of a logistic regression over (host, path, 1 to block or 0 to keep);
    the last one is the bias. Each url's n-grams share a total weight of 1."""
    places = [n_gram_places(host, path) for host, path, _ in urls]
    rows = np.repeat(np.arange(len(urls)), [len(p) for p in places])
    columns, labels = np.concatenate(places), np.array([label for *_, label in urls])
    scale = 1 / np.sqrt(np.bincount(rows, minlength=len(urls)))
    weights = np.zeros(DIMENSIONS + 1)
    for _ in range(rounds):
        odds = weights[-1] + np.bincount(rows, weights[columns], len(urls)) * scale
        slope = (1 / (1 + np.exp(-odds)) - labels) / len(urls)
        weights[:-1] -= rate * (np.bincount(columns, (slope * scale)[rows], DIMENSIONS) + decay * weights[:-1])
        weights[-1] -= rate * slope.sum()
    return weights


def labelled_urls() -> list[tuple[str, str, int]]:
    """The built-in training table."""
    rows = [(url, 1) for url in BLOCKED_URLS] + [(url, 0) for url in KEPT_URLS]
    return [(host, "/" + path, label) for url, label in rows for host, _, path in [url.partition("/")]]


def unseen_host_rates(urls: list[tuple[str, str, int]], folds: int = 5) -> tuple[float, float]:
    """Precision and recall of blocking on hosts that training left out, over all folds."""
    hits = blocked = bad = 0
    for fold in range(folds):
        weights = train_url_model([u for u in urls if crc32(u[0].encode()) % folds != fold])
        for host, path, label in urls:
            if crc32(host.encode()) % folds == fold:
                places = n_gram_places(host, path)
                block = weights[-1] + weights[places].sum() / np.sqrt(len(places)) >= 0
                hits, blocked, bad = hits + (block and label), blocked + block, bad + label
    return hits / max(blocked, 1), hits / max(bad, 1)


def judge_urls(pages: DataFrame, rules: tuple[Rule, ...] = RULES, training: list[tuple[str, str, int]] | None = None) -> DataFrame:
    """One row per row of `pages`: page_id, host, path, rule, verdict, score.

    The longest fitting rule decides; without one, the classifier does, at 0.5 of
    score, the probability that the url should be blocked. Null urls and urls without
    a scheme have an empty host and path, fit no rule and are allowed or blocked by
    the classifier's bias. Repeated rows are each judged, other columns are ignored.
    `training` holds (host, path, 1 to block or 0 to keep); pass labels of the crawl at
    hand, since the built-in ones are few and general."""
    weights = train_url_model(training or labelled_urls())

    @F.pandas_udf("double")
    def blocked(hosts: pd.Series, paths: pd.Series) -> pd.Series:
        odds = [weights[-1] + weights[p].sum() / np.sqrt(len(p)) if len(p) else weights[-1] for p in map(n_gram_places, hosts, paths)]
        return pd.Series(1 / (1 + np.exp(-np.array(odds, dtype=float))))

    host, path = split_url(F.col("url"))
    judged = pages.select("page_id", host.alias("host"), path.alias("path")).withColumn("score", blocked("host", "path"))
    fitting, verdict = F.lit(None).cast("string"), F.when(F.col("score") >= 0.5, "block").otherwise("allow")
    for rule in sorted(rules, key=lambda r: len(r.domain + r.path)):
        fits = ((F.col("host") == rule.domain) | F.col("host").endswith("." + rule.domain)) & F.col("path").startswith(rule.path)
        fitting, verdict = F.when(fits, rule.domain + rule.path).otherwise(fitting), F.when(fits, rule.verdict).otherwise(verdict)
    return judged.select("page_id", "host", "path", fitting.alias("rule"), verdict.alias("verdict"), "score")
