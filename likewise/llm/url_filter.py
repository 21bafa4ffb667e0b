"""Allowing or blocking web addresses by rules and, where none fits, by their wording.

The wording is judged by a logistic regression on hashed runs of characters of
host and path.  It learns from a small table of labelled addresses, so a
corpus can be filtered before any page is read.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

#: Made-up addresses of the kinds that block lists hold: adult, betting, pharmacy, spam, advertising and malware sites.
#: Both lists have sections in several languages, so that a language is no sign of either.
UNWANTED = """
https://adult-videos.example/watch/1 https://www.adult-chat.example/rooms https://xxx-clips.example/new
https://hot-adult.example/fr/12 https://sexcam-live.example/en/4 https://porn-tube.example/best https://www.x-adult.example/77
https://escort-girls.example/city https://nude-pics.example/gallery/5 https://adultfinder.example/join
https://casino-royal.example/play https://www.online-casino.example/es/20 https://best-casino.example/bonus
https://slots-casino.example/win https://poker-win.example/de/3 https://win-jackpot.example/now https://big-win.example/fr/9
https://free-spins.example/slots https://sports-bets.example/odds https://bets-today.example/en/5 https://betting-tips.example/
https://live-bets.example/free https://free-betting.example/es/1 https://lottery-win.example/ticket
https://cheap-meds.example/buy https://pills-online.example/order https://www.diet-pills.example/de/8
https://cheap-viagra.example/now https://pharma-pills.example/fr/70 https://cheap-replica.example/watches
https://cheap-loans.example/apply https://payday-loans.example/fast https://buy-followers.example/cheap
https://spam-links.example/seo https://link-farm.example/en/2 https://backlink-farm.example/buy https://www.spam-blog.example/55
https://content-farm.example/a/3 https://seo-spam.example/post https://spamdomain.example/es/61
https://ads-server.example/click https://track-ads.example/pixel https://adtrack.example/c/1 https://popup-ads.example/show
https://click-track.example/de/10 https://www.ads-network.example/banner https://tracking-pixel.example/t.gif
https://free-iphone.example/claim https://free-gift.example/win https://free-crack.example/serial https://warez-free.example/dl
https://keygen-crack.example/get https://torrent-free.example/movie https://malware-scan.example/alert
https://win-prize.example/claim https://crypto-doubler.example/send https://fake-login.example/bank
https://www.adult-dating.example/de/8 https://live-sexcam.example/fr/30 https://xxx-tube.example/es/2 https://adult-porn.example/hd
https://casino-bonus.example/de/61 https://poker-casino.example/en/18 https://slots-jackpot.example/fr/4 https://free-poker.example/play
https://sports-betting.example/de/27 https://bets-bonus.example/es/13 https://cheap-viagra-pills.example/en/9
https://online-pharma.example/order https://buy-pills.example/fr/58 https://replica-watches.example/cheap
https://fast-loans.example/apply https://payday-cash.example/loans https://buy-backlink.example/seo https://spam-seo.example/de/16
https://ads-click.example/track https://banner-ads.example/es/7 https://pixel-tracking.example/c/9 https://free-prize.example/claim
https://free-warez.example/crack https://serial-keygen.example/free https://torrent-movie.example/free https://fake-bank-login.example/
""".split()

#: Made-up addresses of ordinary sites.
WANTED = """
https://www.daily-news.example/world/1 https://blog.gardening.example/roses https://library.example/catalogue/77
https://www.university.example/courses/physics https://museum.example/visit https://m.weather.example/de/12
https://recipes.example/soup/4 https://docs.software.example/guide.html https://www.cityhall.example/en/services
https://history.example/en/610 https://blog.travelnotes.example/fr/33 https://school.example/timetable
https://research.example/papers/2020 https://www.health-advice.example/en/41 https://forum.cycling.example/thread/9
https://orchestra.example/concerts https://www.theatre.example/programme https://birds.example/species/heron
https://chess-club.example/results https://www.railways.example/timetable https://m.localpaper.example/es/204
https://books.example/reviews/18 https://astronomy.example/en/5 https://www.farmers-market.example/stalls
https://blog.woodwork.example/chairs https://hospital.example/departments https://www.parliament.example/debates
https://maths.example/problems/31 https://www.language-school.example/fr/8 https://blog.knitting.example/en/73
https://radio.example/schedule https://www.football-club.example/fixtures https://science.example/de/90
https://mountains.example/routes https://www.bakery.example/bread https://opensource.example/projects
https://www.city-archive.example/en/93?page=2 https://blog.home-cooking.example/en/12.html https://m.tides.example/de/760
https://www.law-review.example/en/11 https://www.choir.example/es/32 https://blog.old-maps.example/en/44
https://consumer-advice.example/en/808 https://www.film-festival.example/fr/71 https://m.running-club.example/en/600
https://www.open-university.example/en/38 https://blog.beekeeping.example/es/910 https://volunteers.example/en/7
https://www.public-library.example/en/19 https://blog.family-walks.example/de/244 https://m.evening-post.example/en/350
https://www.water-board.example/fr/6 https://rivers.example/en/62 https://www.fire-service.example/en/5
https://www.news-archive.example/world/22 https://blog.cycling-club.example/routes https://www.school-museum.example/visit
https://health-library.example/en/9 https://www.science-museum.example/courses https://m.weather-report.example/fr/15
https://football-news.example/results https://www.theatre-club.example/tickets https://blog.garden-birds.example/species
https://www.language-courses.example/timetable https://history-books.example/reviews/4 https://research-software.example/guide.html
""".split()


class Rule(NamedTuple):
    """A verdict (``allow`` or ``block``) for a host with all its subdomains, where the path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"


_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column) -> Column:
    """What lies between the first ``://`` and the next ``/``, ``?`` or ``#``; empty if there is none."""
    return F.translate(F.regexp_extract(F.coalesce(url, F.lit("")), r"://([^/?#]*)", 1), _UPPER, _LOWER)


def url_path(url: Column) -> Column:
    """What follows the host, up to ``?`` or ``#``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"://[^/?#]*([^?#]*)", 1)


def deciding_rule(host: Column, path: Column, rules: list[Rule]) -> Column:
    """Number of the longest rule that fits, or null; of equally long ones, that with the longer host."""
    chosen = F.lit(None).cast("int")
    for rule in sorted(rules, key=lambda r: (len(r.host + r.path), len(r.host))):
        fits = ((host == rule.host) | host.endswith(f".{rule.host}")) & path.startswith(rule.path)
        chosen = F.when(fits, F.lit(rules.index(rule))).otherwise(chosen)
    return chosen


def labelled_urls() -> list[tuple[str, bool]]:
    """The built-in labelled table: addresses, and whether they are unwanted."""
    return [(url, True) for url in UNWANTED] + [(url, False) for url in WANTED]


_LENGTHS = (3, 4, 5)
_BUCKETS = 1 << 16
_NOT_A_NAME = re.compile(r"[./_\s\0-]+")


def _wording(host: str, path: str) -> tuple[str, str]:
    """Host without its last label and usual first ones, and path without numbers; ``^`` marks the borders of names."""
    site = re.sub(r"^(www|m|blog)\.", "", host.rpartition(".")[0] or host)
    return _NOT_A_NAME.sub("^", f".{site}."), _NOT_A_NAME.sub("^", f"/{re.sub('[0-9]+', '0', path)}/")


def character_runs(urls: list[tuple[str, str]]) -> tuple[np.ndarray, np.ndarray]:
    """Hashed runs of characters of hosts and paths: the number of each run's address and its bucket."""
    rows, buckets = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for part, texts in enumerate(zip(*[_wording(*url) for url in urls], strict=True)):
        codes = np.frombuffer("\n".join(texts).encode("utf-32-le", "replace"), np.uint32).astype(np.uint64)
        border = codes == 10
        owner = np.cumsum(border)
        for n in _LENGTHS:
            count = len(codes) - n + 1
            if count <= 0:
                continue
            value = np.full(count, 2 * n + part, np.uint64)
            whole = np.ones(count, bool)
            for k in range(n):
                value = (value ^ codes[k:k + count]) * np.uint64(0x100000001B3)
                whole &= ~border[k:k + count]
            rows.append(owner[:count][whole])
            buckets.append(((value ^ (value >> np.uint64(32))) % np.uint64(_BUCKETS))[whole].astype(np.int64))
    return np.concatenate(rows), np.concatenate(buckets)


def _chances(rows: np.ndarray, buckets: np.ndarray, count: int, weights: np.ndarray) -> np.ndarray:
    sums = np.bincount(rows, weights[buckets], count) + weights[-1]
    return 1 / (1 + np.exp(-np.clip(sums, -50, 50)))


def _host_and_path(url: str) -> tuple[str, str]:
    found = re.search(r"://([^/?#]*)([^?#]*)", url)
    return (found[1].lower(), found[2]) if found else ("", "")


def train_filter(labelled: list[tuple[str, bool]], prior: float = 0.1, steps: int = 400, rate: float = 0.05,
                 decay: float = 1e-3) -> np.ndarray:
    """Weights of all buckets, fitted by gradient descent, and last the bias; the table is meant to be small.

    The bias is not learned, as the table doesn't tell how common unwanted
    addresses are: ``prior`` is the chance of one whose wording is all new.
    """
    weights = np.zeros(_BUCKETS + 1)
    weights[-1] = np.log(prior / (1 - prior))
    if not labelled:
        return weights
    rows, buckets = character_runs([_host_and_path(url) for url, _ in labelled])
    unwanted = np.array([label for _, label in labelled], float)
    for _ in range(steps):
        error = _chances(rows, buckets, len(labelled), weights) - unwanted
        slope = np.bincount(buckets, error[rows], _BUCKETS)
        weights[:-1] -= rate * (slope / np.sqrt(len(labelled)) + decay * weights[:-1])
    return weights


def judge_urls(pages: DataFrame, rules: list[Rule], weights: np.ndarray, *, threshold: float = 0.5,
               id_column: str = "page_id", url_column: str = "url") -> DataFrame:
    """Judges every address: by the longest rule that fits it, else by its wording.

    Returns one row per input row: the id, ``host``, ``path``, ``rule`` (host and path
    of the deciding rule, or null), ``verdict`` (``allow`` or ``block``) and ``chance``, the
    model's probability that the address is unwanted.  A null address, or one
    without ``://``, has an empty host and path, fits no rule and is allowed.
    Other columns of the input are not looked at.
    """
    shared = pages.sparkSession.sparkContext.broadcast(weights)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            urls = list(zip(batch["host"].to_pylist(), batch["path"].to_pylist(), strict=True))
            chance = _chances(*character_runs(urls), len(urls), shared.value) if urls else np.zeros(0)
            yield batch.append_column("chance", pa.array(chance))

    rows = pages.select(F.col(id_column).alias("id"), url_host(F.col(url_column)).alias("host"),
                        url_path(F.col(url_column)).alias("path"))
    judged = rows.mapInArrow(judge, StructType([*rows.schema.fields, StructField("chance", DoubleType())]))
    number = deciding_rule(F.col("host"), F.col("path"), rules)

    def of_rule(values: list[str]) -> Column:
        return F.get(F.array(*map(F.lit, values)), number) if values else F.lit(None).cast("string")

    by_wording = F.when((F.col("chance") > threshold) & (F.col("host") != ""), "block").otherwise("allow")
    return judged.select(F.col("id").alias(id_column), "host", "path", of_rule([r.host + r.path for r in rules]).alias("rule"),
                         F.coalesce(of_rule([r.verdict for r in rules]), by_wording).alias("verdict"), "chance")
