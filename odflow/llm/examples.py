"""Labelled examples made up by rule, for models whose subject no table labels.

Findings that are keys, tokens or passwords stand beside what only looks like one;
addresses of unwanted sites beside ordinary ones. All values are random letters and
digits drawn from hashes, so that every run makes the same examples.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

EXAMPLES_PER_KIND = 150


def _drawn(kind: str) -> Column:
    """128 hexadecimal digits that belong to this row and kind."""
    return F.sha2(F.concat(F.lit(f"{kind} "), F.col("id")), 512)


def _one_of(values: Sequence[str], kind: str) -> Column:
    return F.element_at(F.array(*map(F.lit, values)), (F.pmod(F.xxhash64("id", F.lit(kind)), F.lit(len(values))) + 1).cast("int"))


def _size(kind: str, least: int, most: int) -> Column:
    return (least + F.pmod(F.xxhash64("id", F.lit(f"size of {kind}")), F.lit(most - least + 1))).cast("int")


def _mixed(kind: str, least: int, most: int) -> Column:
    """Letters of both cases and digits."""
    return F.left(F.regexp_replace(F.base64(F.unhex(_drawn(kind))), "[+/=]", ""), _size(kind, least, most))


def _hex(kind: str, *sizes: int) -> Column:
    return F.left(_drawn(kind), _one_of([str(s) for s in sizes], kind).cast("int"))


def _digits(kind: str, least: int, most: int) -> Column:
    return F.left(F.translate(_drawn(kind), "abcdef", "135790"), _size(kind, least, most))


_NAMED = ['token = "', 'api_key: "', "secret='", 'password = "', 'access_key="', '"api-key": "', "credential = '", "passwd: '"]
_NAMED_BARE = ["token=", "API_KEY=", "secret: ", "password: ", "export ACCESS_KEY=", "private_key = "]
_CLOSED = ['"', '",', '";', '" ', "'", "')"]
_ANYWHERE = ["use ", "", "it is ", "curl -u ", "\n", "set to ", "sent "]
_ENDS = ["", " ", "\n", ".", ", ", " and ", " for the test run"]
_SENTENCE = [" explains the rules", " is where it begins", " and other parts of it", " was read by many people", " has more on this"]
_WORDS = ["chapter", "section", "version", "appendix", "lesson", "figure", "windows", "summer", "exercise", "question"]


def labelled_findings(spark: SparkSession, size: int = EXAMPLES_PER_KIND) -> DataFrame:
    """(secret, value, before, after): findings in their surroundings, ``size`` of each kind."""
    kinds = [
        # keys and tokens, by their form or by what stands around them
        (1, F.concat(_one_of(["AKIA", "ASIA", "AGPA"], "key id"), F.upper(_mixed("key id", 16, 16))), _ANYWHERE, _ENDS),
        (1, F.concat(_one_of(["ghp_", "sk_live_", "xoxb-", "AIza", "glpat-", "npm_"], "marked"), _mixed("marked", 24, 40)), _ANYWHERE, _ENDS),
        (1, _mixed("bearer", 20, 80), ["Authorization: Bearer ", "authorization: bearer ", '-H "Authorization: Bearer ', "X-Auth-Token: "], ["", "\n", '"', " "]),
        (1, F.concat(F.lit("eyJ"), _mixed("head", 20, 33), F.lit("."), _mixed("body", 40, 80)), ["Bearer ", "jwt ", "", "cookie: "], _ENDS),
        (1, _mixed("unnamed", 32, 64), _ANYWHERE, _ENDS),
        (1, _mixed("named", 16, 64), _NAMED, _CLOSED),
        (1, _hex("named hex", 20, 32, 40, 64), _NAMED, _CLOSED),
        (1, _hex("bare hex", 20, 32, 40, 64), _NAMED_BARE, _ENDS),
        (1, _digits("pin", 6, 20), _NAMED, _CLOSED),
        (1, F.concat(_one_of(_WORDS, "phrase"), _digits("phrase", 1, 3), _one_of(["secret", "Horse", "!x", "_river"], "end"), _digits("end", 1, 2)), _NAMED, _CLOSED),
        (1, F.concat(_one_of(_WORDS, "pass"), _digits("pass", 1, 4)), _NAMED, _CLOSED),
        (1, _mixed("login", 8, 14), _NAMED_BARE, ["", "\n", " ", ","]),
        # what only looks like one
        (0, _hex("commit", 40, 40, 64, 20), ["commit ", "in revision ", "sha1 ", "sha256:", "digest: ", "checksum ", "merged as commit ", "hash = ", 'etag: "'], _ENDS),
        (0, _hex("plain hex", 16, 20, 32, 40), ["", "id ", "see ", "\n", "object "], _ENDS),
        (0, _digits("number", 16, 20), ["card ", "number ", "order ", "account ", "", "call ", "invoice no. "], _ENDS),
        (0, _hex("address", 16, 20, 32, 40), ["https://x.example.com/", "/srv/data/", "see http://example.org/a/", "files/"], ["/page", "/", ".html", "/a", ""]),
        (0, _mixed("link", 16, 40), ["https://x.example.com/", "http://example.org/v/", "cdn.example.net/"], ["/page", "/", ".png", ".html", "/a"]),
        (0, F.concat(_one_of(_WORDS, "slug"), F.lit("-of-the-"), _one_of(_WORDS, "slug end"), F.lit("-"), _digits("slug", 1, 4)), ["", "https://example.com/", "/", "see "], _ENDS),
        (0, F.concat(F.initcap(_one_of(_WORDS, "name")), F.initcap(_one_of(_WORDS, "name end")), F.lit("Configuration"), _digits("name", 1, 2)), ["class ", "", "new ", "import "], ["(", "", ".", " "]),
        (0, F.concat(_one_of(_WORDS, "rule"), F.lit("_"), _one_of(_WORDS, "rule end"), F.lit("_total_"), _digits("rule", 1, 2)), ["", "set ", "the "], [" = ", "", " "]),
        (0, F.concat(F.repeat(F.lit("-"), _size("line", 15, 60)), _digits("line", 1, 1)), ["", "\n"], _ENDS),
        (0, F.concat(_one_of(_WORDS, "prose"), _digits("prose", 0, 3)), ["password: ", "token: ", "secret: ", "credential: "], _SENTENCE),
        (0, _one_of([*_WORDS, "required", "unknown", "changed", "forgotten"], "prose word"), ["password: ", "token = ", "secret: ", "password="], [*_SENTENCE, "", ".", " "]),
    ]
    rows = [
        F.struct(F.lit(float(secret)).alias("secret"), value.alias("value"), _one_of(before, f"before {k}").alias("before"), _one_of(after, f"after {k}").alias("after"))
        for k, (secret, value, before, after) in enumerate(kinds)
    ]
    return spark.range(size).select(F.inline(F.array(*rows)))


_NAMES = ["river", "north", "city", "library", "garden", "museum", "school", "daily", "open", "science", "travel", "kitchen", "music", "health", "forest", "market"]
_LURES = ["casino", "poker", "bonus", "win", "adult", "cams", "ads", "track", "click", "spam", "farm", "pills", "loans", "free", "cheap", "prize"]


def labelled_addresses(spark: SparkSession, size: int = 12 * EXAMPLES_PER_KIND) -> DataFrame:
    """(url, blocked): ``size`` addresses of unwanted sites and as many ordinary ones."""
    scheme, section = _one_of(["http://", "https://"], "scheme"), _one_of(["en", "de", "fr", "es", "news", "p", "articles"], "section")
    top = _one_of(["com", "org", "net", "example.com", "example.org", "example.net", "info"], "top")
    ordinary = F.concat(
        scheme, _one_of(["", "", "www.", "m.", "blog."], "part"), _one_of(_NAMES, "name"), _one_of(["", "", "", *_NAMES, "-online"], "more"), F.lit("."), top, F.lit("/"), section, F.lit("/"),
        _one_of(["", "about/", "2024/"], "folder"), _digits("page", 1, 5), _one_of(["", "/", ".html", "?page=2&ref=x", "?utm_source=feed", "#top"], "tail"),
    )
    host = F.concat(_one_of(_LURES, "lure"), _one_of(["-", "-", "-", "", "4"], "join"), _one_of([*_LURES, "x"], "second lure"), _one_of(["", "", "", "-24", "777"], "mark"))
    tracked = F.concat(F.lit("?id="), _digits("id", 6, 18), F.lit("&aff="), _mixed("aff", 4, 16), F.lit("&sub="), _digits("sub", 1, 8))
    unwanted = F.concat(
        scheme, _one_of(["", "", "www.", "m.", "blog.", "go.", "x1."], "part"), host, F.lit("."), _one_of(["com", "org", "net", "example.com", "example.org", "example.net", "info", "top", "xyz"], "their top"), F.lit("/"), section, F.lit("/"),
        _digits("their page", 1, 9), F.when(F.pmod("id", F.lit(3)) == 0, tracked).otherwise(_one_of(["", "/", ".html", "?page=2&ref=x", "?utm_source=feed", "#top"], "tail")),
    )
    return spark.range(size).select(F.inline(F.array(F.struct(ordinary.alias("url"), F.lit(0).alias("blocked")), F.struct(unwanted.alias("url"), F.lit(1).alias("blocked")))))
